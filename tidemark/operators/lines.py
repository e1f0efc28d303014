"""Operators for raw files delivered as numbered lines.

A raw line carries its position in the source (``line_no``). A line may be
delivered twice whole; such copies share ``line_no`` and count once. Keyed
loads keep the first line per key and reject the later ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def distinct_lines(df: DataFrame, order_col: str = "line_no") -> DataFrame:
    """One row per source line: copies of a line (same ``order_col``) collapse.

    The aggregation is partial per task, so a line copied many times costs
    one row per task in the shuffle.
    """
    return df.dropDuplicates([order_col])


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_col: str = "line_no"
) -> tuple[DataFrame, DataFrame]:
    """Split distinct lines into the first line per key and the later ones.

    Returns ``(winners, losers)``. ``winners`` holds exactly one row per key:
    the row with the lowest ``order_col``. ``losers`` holds one row per later
    line of a key (copies of the winning line are neither). Both sides come
    from one shuffle on ``keys`` and one sort within each partition.
    """
    w = Window.partitionBy(*keys).orderBy(order_col)
    ranked = df.withColumn("_rn", F.row_number().over(w)).withColumn("_first", F.min(order_col).over(w))
    winners = ranked.where(F.col("_rn") == 1).drop("_rn", "_first")
    losers = (
        ranked.where(F.col(order_col) > F.col("_first"))
        .drop("_rn", "_first")
        .dropDuplicates([*keys, order_col])
    )
    return winners, losers


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first by ``order``.

    Planned as a window with a row-number limit, which Spark runs as a
    partial per-task limit before the shuffle, so a hot key sends at most
    one row per task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def rejects(df: DataFrame, reason: str, order_col: str = "line_no") -> DataFrame:
    """Rejected lines as (line_no, reason)."""
    return df.select(F.col(order_col).alias("line_no"), F.lit(reason).alias("reason"))
