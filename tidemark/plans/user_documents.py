"""Nested user documents: one document per profiled user holding its impressions.

A document is a profile (user_id, age, gender, location, interests) plus
``events``, an array of enriched impressions sorted newest first (ts
descending, ties by event_id ascending). Queries render it as JSON text with
times written 'yyyy-MM-dd HH:mm:ss' and nulls kept.

The most active user holds about 2% of all impressions, so documents are
stored in pieces: profiles once, and impressions in short sorted arrays per
user and day. A user's whole array exists only in the result of a query that
asks for it, joined from sorted pieces.

Reports over the documents (hourly clicks, ad fatigue, top categories) read
the same rows directly from the enriched impressions of profiled users
rather than exploding stored arrays, so they stay flat, partially
aggregated group-bys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.codes import decode
from tidemark.operators.ranking import top_n_per_key
from tidemark.plans.ad_ingest import Ads
from tidemark.plans.ad_reports import advertised_campaigns, interest_names
from tidemark.session import stored
from tidemark.sources.keyed import missing_keys, read_table, table_exists, write_table
from tidemark.sources.versions import VersionedTable

# Fields of one enriched impression, in document order.
EVENT_FIELDS = [
    "campaign_id",
    "campaign_name",
    "advertiser_name",
    "min_age",
    "max_age",
    "interest",
    "location",
    "event_id",
    "user_id",
    "device_type",
    "ts",
    "click_ts",
]
PROFILE_FIELDS = ["user_id", "age", "gender", "location", "interests"]

# Most impressions that one stored value holds.
CHUNK_EVENTS = 20
CHUNK_SCHEMA = (
    "user_id bigint, date date, chunk int, events array<struct<campaign_id: bigint, campaign_name: string, "
    "advertiser_name: string, min_age: int, max_age: int, interest: string, location: string, event_id: string, "
    "user_id: bigint, device_type: string, ts: timestamp_ntz, click_ts: timestamp_ntz>>"
)

# How times are written inside JSON documents.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
}

HOURLY_ADVERTISER = "Advertiser_1"
HOURLY_START = dt.datetime(2024, 2, 1)
HOURLY_END = dt.datetime(2024, 2, 8)
FATIGUE_MINIMUM = 5
APPEND_CUTOFF = dt.datetime(2024, 2, 15)
HISTORY_USER = 1


def user_profiles(ads: Ads) -> DataFrame:
    """One profile per loaded user with a location and at least one interest."""
    return (
        ads.users.where(F.col("location_id").isNotNull())
        .join(interest_names(ads.user_interests), "user_id")
        .select("user_id", "age", "gender", decode("location", "location_id").alias("location"), "interests")
    )


def campaign_dimension(ads: Ads) -> DataFrame:
    """Campaigns that have an advertiser and fully coded targeting, with both spelled out."""
    targeting = ads.targeting.where(F.col("interest_id").isNotNull() & F.col("location_id").isNotNull()).select(
        "campaign_id", "min_age", "max_age", decode("interest", "interest_id").alias("interest")
    )
    return advertised_campaigns(ads).join(targeting, "campaign_id").drop("advertiser_id")


def enriched_events(ads: Ads, campaigns: DataFrame | None = None) -> DataFrame:
    """Loaded impressions with campaign, advertiser, targeting, location and device spelled out.

    Impressions lacking a campaign, device or location, or whose campaign has
    no advertiser or no fully coded targeting, are dropped. ``campaigns`` is
    the campaign dimension, where it has been assembled beforehand.
    """
    campaigns = campaign_dimension(ads) if campaigns is None else campaigns
    events = ads.events.where(
        F.col("campaign_id").isNotNull() & F.col("device_id").isNotNull() & F.col("location_id").isNotNull()
    )
    return events.join(campaigns, "campaign_id").select(
        "campaign_id",
        "campaign_name",
        "advertiser_name",
        "min_age",
        "max_age",
        "interest",
        decode("location", "location_id").alias("location"),
        "event_id",
        "user_id",
        decode("device", "device_id").alias("device_type"),
        "ts",
        "click_ts",
    )


def events_to_store(ads: Ads) -> DataFrame:
    """The enriched impressions, their campaign dimension stored first.

    Spark then knows how small it is and can broadcast it, where it would
    shuffle all impressions by campaign for a dimension of unknown size.
    """
    return enriched_events(ads, stored(campaign_dimension(ads), "campaign-dimension"))


def profiled_events(ads: Ads, profiles: DataFrame | None = None) -> DataFrame:
    """Enriched impressions of users that have a profile: the rows inside the documents."""
    profiles = profiles if profiles is not None else user_profiles(ads)
    return enriched_events(ads).join(profiles.select("user_id"), "user_id", "left_semi")


def _newest_first(a: Column, b: Column) -> Column:
    return (
        F.when(a["ts"] > b["ts"], -1)
        .when(a["ts"] < b["ts"], 1)
        .when(a["event_id"] < b["event_id"], -1)
        .when(a["event_id"] > b["event_id"], 1)
        .otherwise(0)
    )


def sort_events(events: Column) -> Column:
    """Sort an events array newest first, ties by event_id ascending."""
    return F.array_sort(events, _newest_first)


def event_arrays(events: DataFrame) -> DataFrame:
    """(user_id, events): per-user arrays of event structs, newest first.

    Two-step build: sorted chunks per (user, hour), then chunks ordered by
    hour descending and flattened. Hours never overlap, so the flattened
    array is globally sorted.
    """
    element = F.struct(*[F.col(c) for c in EVENT_FIELDS])
    chunks = (
        events.withColumn("_hour", F.date_trunc("hour", "ts"))
        .groupBy("user_id", "_hour")
        .agg(sort_events(F.collect_list(element)).alias("_chunk"))
    )
    return chunks.groupBy("user_id").agg(
        F.flatten(
            F.transform(
                F.sort_array(F.collect_list(F.struct("_hour", "_chunk")), asc=False),
                lambda c: c["_chunk"],
            )
        ).alias("events")
    )


def with_events(profiles: DataFrame, arrays: DataFrame) -> DataFrame:
    """Profiles with their (user_id, events) arrays; a profile without events gets an empty one."""
    empty = F.array().cast(arrays.schema["events"].dataType)
    return profiles.join(arrays, "user_id", "left").select(
        *PROFILE_FIELDS, F.coalesce("events", empty).alias("events")
    )


def build_documents(profiles: DataFrame, events: DataFrame) -> DataFrame:
    """Documents for every profile, straight from the impressions."""
    return with_events(profiles, event_arrays(events.join(profiles.select("user_id"), "user_id", "left_semi")))


def event_chunks(events: DataFrame, size: int = CHUNK_EVENTS) -> DataFrame:
    """(user_id, date, chunk, events): a user's impressions of a day, newest first, ``size`` to an array.

    Chunks count from 1 within the day. Impressions are shuffled once, to
    ranges of date and user: numbering and gathering them needs no other
    exchange, and the chunks lie as a table by date is written.
    """
    tasks = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dated = events.select(*EVENT_FIELDS, F.to_date("ts").alias("date")).repartitionByRange(tasks, "date", "user_id")
    place = F.row_number().over(Window.partitionBy("user_id", "date").orderBy(F.desc("ts"), "event_id")) - 1
    return (
        dated.withColumn("chunk", (F.floor(place / size) + 1).cast("int"))
        .groupBy("user_id", "date", "chunk")
        .agg(sort_events(F.collect_list(F.struct(*EVENT_FIELDS))).alias("events"))
    )


def chunks_as_arrays(chunks: DataFrame) -> DataFrame:
    """(user_id, events): each user's chunks joined into one array, newest first."""
    piece = F.struct("date", (-F.col("chunk")).alias("_place"), "events")
    newest_first = F.sort_array(F.collect_list(piece), asc=False)
    return chunks.groupBy("user_id").agg(F.flatten(F.transform(newest_first, lambda c: c["events"])).alias("events"))


def documents_as_json(docs: DataFrame) -> DataFrame:
    """Render the events array of each document as JSON text."""
    return docs.select(*[c for c in docs.columns if c != "events"], events_json("events").alias("events"))


def events_json(events: Column | str) -> Column:
    col = F.col(events) if isinstance(events, str) else events
    return F.to_json(col, JSON_OPTIONS)


def user_documents(ads: Ads) -> DataFrame:
    """The document collection with natively nested events."""
    profiles = user_profiles(ads)
    return build_documents(profiles, enriched_events(ads))


def migrate_user_documents(ads: Ads) -> DataFrame:
    """One document per profiled user, events as JSON array text, newest first."""
    return documents_as_json(user_documents(ads))


def user_history(ads: Ads, user_id: int = HISTORY_USER) -> DataFrame:
    """One user's whole events array as JSON text; no row without a document.

    The user filter is applied to the profiles and impressions before the
    arrays are built, so only that user's rows are collected.
    """
    profiles = user_profiles(ads).where(F.col("user_id") == user_id)
    events = enriched_events(ads).where(F.col("user_id") == user_id)
    docs = build_documents(profiles, events)
    return docs.select("user_id", events_json("events").alias("events"))


def export_user_history(ads: Ads, user_id: int = HISTORY_USER) -> DataFrame:
    """One user's history as a JSON object {"events": [...]} with times as text."""
    profiles = user_profiles(ads).where(F.col("user_id") == user_id)
    events = enriched_events(ads).where(F.col("user_id") == user_id)
    docs = build_documents(profiles, events)
    return docs.select("user_id", F.to_json(F.struct("events"), JSON_OPTIONS).alias("json"))


def write_export(doc: DataFrame, path: str) -> None:
    """Write each exported history document as it is, in a folder named by its user."""
    doc.select("user_id", F.col("json").alias("value")).write.mode("overwrite").partitionBy("user_id").text(path)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read exported documents back as (user_id, json)."""
    files = spark.read.schema("value string, user_id bigint").text(path)
    return files.select("user_id", F.col("value").alias("json"))


def user_latest_events(ads: Ads, n: int = 5) -> DataFrame:
    """The ``n`` latest impressions of every document, as JSON array text.

    Taken with a per-user row-number limit over the flat impressions, which
    Spark applies per task before the shuffle, instead of slicing whole
    arrays.
    """
    profiles = user_profiles(ads)
    latest = top_n_per_key(
        profiled_events(ads, profiles), ["user_id"], n, [F.desc("ts"), F.asc("event_id")]
    )
    docs = build_documents(profiles, latest)
    return docs.select("user_id", events_json("events").alias("events"))


def hourly_clicks(
    ads: Ads,
    advertiser_name: str = HOURLY_ADVERTISER,
    start: dt.datetime = HOURLY_START,
    end: dt.datetime = HOURLY_END,
) -> DataFrame:
    """An advertiser's clicks per campaign name and hour of click time within [start, end)."""
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(end).cast("timestamp_ntz")
    clicks = profiled_events(ads).where(
        (F.col("advertiser_name") == advertiser_name) & (F.col("click_ts") >= lo) & (F.col("click_ts") < hi)
    )
    return (
        clicks.groupBy("campaign_name", F.hour("click_ts").alias("_h"))
        .agg(F.count(F.lit(1)).alias("clicks"))
        .orderBy("campaign_name", "_h")
        .select("campaign_name", F.format_string("%d-%d", F.col("_h"), F.col("_h") + 1).alias("hours"), "clicks")
    )


def ad_fatigue(ads: Ads, minimum: int = FATIGUE_MINIMUM) -> DataFrame:
    """(user, campaign name) pairs with at least ``minimum`` impressions and no click."""
    return (
        profiled_events(ads)
        .groupBy("user_id", "campaign_name")
        .agg(F.count(F.lit(1)).alias("impressions"), F.count("click_ts").alias("_clicks"))
        .where((F.col("impressions") >= minimum) & (F.col("_clicks") == 0))
        .select("user_id", "campaign_name", "impressions")
    )


def top_user_categories(ads: Ads, n: int = 3) -> DataFrame:
    """Each user's ``n`` most clicked targeted interest categories."""
    counts = (
        profiled_events(ads)
        .where(F.col("click_ts").isNotNull())
        .groupBy("user_id", F.col("interest").alias("category"))
        .agg(F.count(F.lit(1)).alias("clicks"))
    )
    return top_n_per_key(counts, ["user_id"], n, [F.desc("clicks"), F.asc("category")])


class DocumentStore:
    """The user documents under one folder, in pieces of bounded size.

    ``profiles`` holds one row per user, ``event_chunks`` the impressions as
    ``event_chunks`` cuts them, partitioned by date. Adding impressions
    rewrites only the dates they fall on. Whole documents are put together
    when they are read.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def profiles(self) -> DataFrame:
        return read_table(self.spark, f"{self.root}/profiles")

    def chunks(self) -> DataFrame:
        path = f"{self.root}/event_chunks"
        if not table_exists(self.spark, path):
            return self.spark.createDataFrame([], CHUNK_SCHEMA)
        return read_table(self.spark, path).select("user_id", "date", "chunk", "events")

    def read(self) -> DataFrame:
        return with_events(self.profiles(), chunks_as_arrays(self.chunks()))

    def migrate(self, profiles: DataFrame, events: DataFrame) -> None:
        """Store the profiles, then those of their impressions that are not stored yet."""
        write_table(profiles.select(*PROFILE_FIELDS), f"{self.root}/profiles", cluster_by=["user_id"])
        self.append(events)

    def append(self, events: DataFrame) -> None:
        """Add profiled users' impressions; event ids that are stored already are skipped.

        An event keeps its date, so only the stored files of the new
        impressions' dates, a calendar's worth at most, are read.
        """
        table = VersionedTable(self.spark, f"{self.root}/event_chunks")
        unprofiled = missing_keys(events, "user_id", self.profiles())
        events = events.where(F.col("user_id").isNotNull()).join(unprofiled, "user_id", "left_anti")
        if not table.exists():
            merged = events
        else:
            chunks = self.chunks().where(F.col("date").isin(_dates(events)))
            known = chunks.select(F.explode("events.event_id").alias("event_id"))
            fresh = stored(events.join(known, "event_id", "left_anti").select(*EVENT_FIELDS), "new-events")
            kept = chunks.where(F.col("date").isin(_dates(fresh))).select(F.inline("events"))
            merged = kept.unionByName(fresh)
        table.write(event_chunks(merged), "date", keep="other")


def _dates(events: DataFrame) -> list[dt.date]:
    return [row["date"] for row in events.select(F.to_date("ts").alias("date")).distinct().collect()]


def store_in_two_deliveries(spark: SparkSession, ads: Ads, root: str, cutoff: dt.datetime = APPEND_CUTOFF) -> DocumentStore:
    """Migrate impressions before ``cutoff``, then append every impression.

    The stored documents equal a one-shot migration; appending the same batch
    again adds nothing.
    """
    store = DocumentStore(spark, root)
    events = events_to_store(ads)
    store.migrate(user_profiles(ads), events.where(F.col("ts") < F.lit(cutoff).cast("timestamp_ntz")))
    store.append(events)
    return store
