"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node reaches: (node, component), for nodes with links.

    ``links`` holds (a, b) pairs of longs in any order; repeated pairs and
    pairs of a node with itself do no harm. Every round points all neighbours
    of a node to the smallest of them, first the larger ones, then the smaller
    ones, until each component is a star around its smallest node; rounds grow
    with the logarithm of the component size. The links of each round are
    checkpointed to the shared folder, so plans stay short and a lost executor
    costs one round. Minima are combined before they are shuffled, and the
    planner splits the hot side of the joins.
    """
    checkpoint_root(links.sparkSession)
    pairs = _ordered(links)
    pairs = pairs.checkpoint()
    while True:
        larger = _point_to_smallest(pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))), True)
        # After that step a link leads from a larger node to a smaller one.
        step = _ordered(_point_to_smallest(larger, False)).checkpoint()
        same = step.exceptAll(pairs).isEmpty() and step.count() == pairs.count()
        pairs = step
        if same:
            break
    stars = pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())


def _ordered(links: DataFrame) -> DataFrame:
    """Distinct links from the larger node ``a`` to the smaller node ``b``."""
    return (
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )


def _point_to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link each neighbour ``b`` of ``a`` to the smallest of ``a`` and its neighbours.

    With ``larger_only`` the neighbours above ``a`` move, else all of them and
    ``a`` itself.
    """
    smallest = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = links.join(smallest, "a")
    if larger_only:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b").distinct()
    return moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
        smallest.select("a", F.col("least").alias("b"))
    )
