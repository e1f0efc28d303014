"""Keyed tables on Parquet: overwrite, insert-if-absent and upsert.

A keyed table holds at most one row per key. The write modes cover the loads:

* ``write_table`` replaces the whole table;
* ``insert_if_absent`` appends only rows whose key is not stored yet, so a
  repeated load adds nothing and a stored row never changes;
* ``upsert_by_key`` replaces stored rows that share a key with new rows and
  adds the rest, ``replace_partitions`` replaces whole partition values.

Every write publishes a new version of the table in one step (see
``versions``), so a job that stops half-way leaves the old one whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import stored
from tidemark.sources.versions import VersionedTable


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a version of a table has been published at ``path``."""
    return VersionedTable(spark, path).exists()


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return VersionedTable(spark, path).read()


def missing_keys(rows: DataFrame, key: str, parents: DataFrame) -> DataFrame:
    """The values of ``key`` in ``rows`` that ``parents`` lacks, stored; null is none.

    They are few as a rule, so Spark can broadcast them to tell the rows apart,
    where a join with all parents shuffles whole rows.
    """
    keys = rows.where(F.col(key).isNotNull()).select(key).distinct()
    return stored(keys.join(parents.select(key), key, "left_anti"), "missing-keys")


def by_partition_value(df: DataFrame, column: str, spread: Sequence[str] = ()) -> DataFrame:
    """Distribute rows for a write partitioned by ``column``, over ``spark.sql.shuffle.partitions`` tasks.

    With ``spread`` the rows are range-partitioned on ``column`` then
    ``spread``: small partition values stay whole in one task, while a hot
    value (a day or minute holding a large share of the rows) is cut into
    several ranges, written by several tasks as several files. Without it
    rows are hashed on ``column`` alone, one task per value.

    The task count is explicit so that adaptive execution does not coalesce
    a small shuffle into one task, which would then write every partition
    folder's file one after another.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if spread:
        return df.repartitionByRange(tasks, column, *spread)
    return df.repartition(tasks, column)


def arranged(
    df: DataFrame, partition_by: str | None = None, sort_by: Sequence = (), cluster_by: Sequence[str] = (), spread: Sequence[str] = ()
) -> DataFrame:
    """Distribute and sort rows for a write.

    ``cluster_by`` range-partitions rows on the sort order (``sort_by``, or
    the cluster keys alone), so each file holds a contiguous key range:
    lookups skip whole files and row groups by their statistics, and a key
    holding a large share of the rows is spread over several files instead
    of being written by one task. ``sort_by`` orders rows inside each file.
    ``spread`` lets a large partition value be written by several tasks
    (see ``by_partition_value``).
    """
    if partition_by:
        df = by_partition_value(df, partition_by, spread)
    elif cluster_by:
        tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        df = df.repartitionByRange(tasks, *(sort_by or cluster_by))
    return df.sortWithinPartitions(*sort_by) if sort_by else df


def write_table(
    df: DataFrame,
    path: str,
    partition_by: str | None = None,
    sort_by: Sequence = (),
    cluster_by: Sequence[str] = (),
    spread: Sequence[str] = (),
) -> None:
    """Replace the table at ``path``, its rows distributed and sorted by ``arranged``."""
    VersionedTable(df.sparkSession, path).write(arranged(df, partition_by, sort_by, cluster_by, spread), partition_by)


def insert_if_absent(
    spark: SparkSession, rows: DataFrame, path: str, keys: Sequence[str], partition_by: str | None = None
) -> None:
    """Append the rows of ``rows`` whose key is not yet in the table at ``path``.

    ``rows`` must already hold one row per key. The anti join reads only the
    key columns of the stored table.
    """
    table = VersionedTable(spark, path)
    if table.exists():
        rows = rows.join(table.read().select(*keys), list(keys), "left_anti")
    table.write(arranged(rows, partition_by), partition_by, keep="all")


def replace_partitions(rows: DataFrame, path: str, partition_by: str, spread: Sequence[str] = (), batch: str | None = None) -> None:
    """Write ``rows`` partitioned by ``partition_by``, replacing only the partition values present in ``rows``.

    Every other value keeps its files. Rows are distributed by
    ``by_partition_value`` first, so a value is written as one file unless it
    is large enough to be spread over several tasks.
    """
    table = VersionedTable(rows.sparkSession, path)
    table.write(by_partition_value(rows, partition_by, spread), partition_by, keep="other", batch=batch)


def upsert_by_key(
    spark: SparkSession,
    rows: DataFrame,
    path: str,
    keys: Sequence[str],
    partition_by: str | None = None,
    cluster_by: Sequence[str] = (),
    sort_by: Sequence = (),
) -> None:
    """Merge ``rows`` into the keyed table at ``path``: new rows replace stored ones.

    Counts and sums in ``rows`` replace stored values; nothing is added up.
    With ``partition_by`` (which must be part of ``keys``) only partitions
    that ``rows`` touches are rewritten.
    """
    table = VersionedTable(spark, path)
    if table.exists():
        old = table.read()
        if partition_by:
            old = old.join(rows.select(partition_by).distinct(), partition_by, "left_semi")
        kept = old.join(rows.select(*keys), list(keys), "left_anti")
        rows = kept.select(*rows.columns).unionByName(rows)
    spread = [key for key in keys if key != partition_by]
    table.write(arranged(rows, partition_by, sort_by, cluster_by, spread), partition_by, keep="other" if partition_by else "none")
