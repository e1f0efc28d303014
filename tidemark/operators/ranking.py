"""Ranking operators: global top-n, top-n per key and dense row numbering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import checkpoint_root


def check_n(n: int) -> int:
    """Validate a leaderboard size; below 1 is an error."""
    if not isinstance(n, int) or isinstance(n, bool) or n < 1:
        raise ValueError(f"n must be a positive integer, got {n!r}")
    return n


def top_n(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """The first ``n`` rows by ``order``, in that order.

    Planned as TakeOrderedAndProject: every task keeps its own best ``n`` and
    only those meet in the final merge, so no task sees the whole input.
    ``order`` must end in a unique key so that ties resolve the same way on
    every run.
    """
    return df.orderBy(*order).limit(check_n(n))


def top_n_per_key(df: DataFrame, keys: Sequence[str], n: int, order: Sequence[Column]) -> DataFrame:
    """The first ``n`` rows by ``order`` within each group of ``keys``.

    ``row_number() <= n`` becomes a WindowGroupLimit, applied per task before
    the shuffle as well as after it, so a hot key ships at most ``n`` rows per
    task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= check_n(n)).drop("_rank")


def number_rows(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Add ``name`` = 1, 2, 3, ... following ``order`` over the whole DataFrame.

    ``order`` must be unique per row. A global ``row_number()`` would move
    every row into one task; instead rows are range-partitioned and sorted by
    ``order``, each partition numbers its rows locally, and a per-partition
    offset (one row per partition, so a bounded broadcast) turns local numbers
    into global ones. The ranged rows are checkpointed to the shared
    checkpoint folder first so that the counts and the rows they offset come
    from the same materialised partitions.
    """
    checkpoint_root(df.sparkSession)
    ranged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    local = F.col("_local") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + local + F.lit(1))
        .drop("_part", "_local", "_offset")
    )
