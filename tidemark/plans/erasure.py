"""Erasing users: everything stored under their ids goes, from the loaded tables to the rollups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.plans.ad_ingest import AdStore
from tidemark.plans.ad_rollups import RollupStore
from tidemark.plans.user_documents import DocumentStore
from tidemark.sources.versions import VersionedTable


def erase_users(tables: AdStore, documents: DocumentStore, rollups: RollupStore, user_ids: Sequence[int]) -> DataFrame:
    """Delete the rows of ``user_ids`` from every table that has user ids.

    Returns (table, removed, kept) with row counts. Only folders that hold
    rows of these users are written anew, and each table switches to its new
    version in one step. Stopped half-way, the job can be run again; a run
    after a whole one removes nothing. Rows without a user id stay. Children
    go before the users themselves, so no row is ever left without its user.
    """
    spark = tables.spark
    stored = {
        "user_interests": (tables.path("user_interests"), None),
        "events": (tables.path("events"), "date"),
        "user_timeline": (rollups.path("user_timeline"), None),
        "daily_user_clicks": (rollups.path("daily_user_clicks"), "date"),
        "user_documents": (f"{documents.root}/profiles", None),
        "users": (tables.path("users"), None),
    }
    condition = F.col("user_id").cast("string").isin(*(str(user_id) for user_id in user_ids))
    VersionedTable(spark, f"{documents.root}/event_chunks").delete(condition, "date")
    counts = []
    for name, (path, by) in stored.items():
        table = VersionedTable(spark, path)
        before = table.read().count()
        table.delete(condition, by)
        kept = table.read().count()
        counts.append((name, before - kept, kept))
    return spark.createDataFrame(counts, "table string, removed bigint, kept bigint")
