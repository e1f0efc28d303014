"""Daily rollups, per-user timelines and trailing-period leaderboards.

The rollups are the stored, pre-aggregated form of the impression table:

* ``daily_campaign_ctr``     - (date, campaign_name): impressions, clicks, ctr;
* ``daily_advertiser_spend`` - (date, advertiser_name): cost rounded per day;
* ``daily_region_spend``     - (date, region, advertiser_name): cost per day;
* ``daily_user_clicks``      - (date, user_id as text): clicks;
* ``user_timeline``          - one flat row per impression of a known user.

The date is always the calendar date of the impression time ``ts``, also for
clicks that happen on a later day.

Plan shape. Impressions are first aggregated per (date, campaign_id), a
partial aggregation that runs map-side, so the join to the campaign and
advertiser dimensions sees one row per campaign and day, not one per
impression; the hot campaign only ever meets that partial aggregation. The
leaderboards read the daily tables with a date-range filter, which prunes
whole ``date=`` partitions of a stored rollup; the ranking is a
TakeOrderedAndProject (global) or a WindowGroupLimit (per region).

The stored tables are written partitioned by date. ``RollupStore`` replaces
exactly the dates a delivery touches, recomputed from all stored impressions
of those dates, and leaves every other date's files alone.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.codes import decode
from tidemark.functions.numeric import money, percent, percent_half_up
from tidemark.operators.ranking import number_rows, top_n, top_n_per_key
from tidemark.plans.ad_ingest import Ads, AdStore, RawAds
from tidemark.plans.ad_reports import advertised_campaigns
from tidemark.sources.keyed import read_table, replace_partitions, table_exists, upsert_by_key

# Default parameters of the lookups and leaderboards.
CTR_CAMPAIGN = "Campaign_4"
CTR_DATE = dt.date(2024, 2, 14)
AS_OF = dt.date(2024, 3, 1)
TRAILING_DAYS = 30

ROLLUP_TABLES = (
    "daily_campaign_ctr",
    "user_timeline",
    "daily_advertiser_spend",
    "daily_region_spend",
    "daily_user_clicks",
)


def impression_date(ts: str = "ts") -> Column:
    return F.to_date(F.col(ts))


def _daily_campaign_totals(events: DataFrame, *group: str) -> DataFrame:
    """Impressions, clicks and exact cost per (date, campaign_id, ``group``)."""
    return (
        events.where(F.col("campaign_id").isNotNull())
        .groupBy(impression_date().alias("date"), "campaign_id", *group)
        .agg(
            F.count(F.lit(1)).alias("impressions"),
            F.count("click_ts").alias("clicks"),
            F.sum("ad_cost").alias("cost"),
        )
    )


def daily_campaign_ctr(ads: Ads) -> DataFrame:
    """Impressions, clicks and unrounded ctr per (date, campaign_name).

    Campaigns that share a name fold together after the per-id partial sums.
    """
    names = ads.campaigns.select("campaign_id", "campaign_name")
    return (
        _daily_campaign_totals(ads.events)
        .join(names, "campaign_id")
        .groupBy("date", "campaign_name")
        .agg(F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"))
        .select("date", "campaign_name", "impressions", "clicks", percent("clicks", "impressions").alias("ctr"))
    )


def user_timeline(ads: Ads) -> DataFrame:
    """One row per impression of a non-null user on a resolved campaign.

    ``was_clicked`` is derived from ``click_ts``; the flag the source sent is
    not trusted.
    """
    names = ads.campaigns.select("campaign_id", "campaign_name")
    events = ads.events.where(F.col("user_id").isNotNull() & F.col("campaign_id").isNotNull())
    return events.join(names, "campaign_id").select(
        "user_id", "ts", "event_id", "campaign_name", F.col("click_ts").isNotNull().alias("was_clicked")
    )


def daily_advertiser_spend(ads: Ads) -> DataFrame:
    """Cost per (date, advertiser_name), summed exactly and rounded once per day."""
    return (
        _daily_campaign_totals(ads.events)
        .join(advertised_campaigns(ads).select("campaign_id", "advertiser_name"), "campaign_id")
        .groupBy("date", "advertiser_name")
        .agg(money(F.sum("cost")).alias("cost"))
    )


def daily_region_spend(ads: Ads) -> DataFrame:
    """Cost per (date, region of the impression, advertiser_name), rounded once per day."""
    events = ads.events.where(F.col("location_id").isNotNull())
    return (
        _daily_campaign_totals(events, "location_id")
        .join(advertised_campaigns(ads).select("campaign_id", "advertiser_name"), "campaign_id")
        .groupBy("date", decode("location", "location_id").alias("region"), "advertiser_name")
        .agg(money(F.sum("cost")).alias("cost"))
    )


def daily_user_clicks(ads: Ads) -> DataFrame:
    """Clicks per (impression date, user_id written as decimal text)."""
    clicks = ads.events.where(F.col("user_id").isNotNull() & F.col("click_ts").isNotNull())
    return (
        clicks.groupBy(impression_date().alias("date"), "user_id")
        .agg(F.count(F.lit(1)).alias("clicks"))
        .select("date", F.col("user_id").cast("string").alias("user_id"), "clicks")
    )


def rollups(ads: Ads) -> dict[str, DataFrame]:
    """The five rollup tables, by name, as lazy DataFrames."""
    return {
        "daily_campaign_ctr": daily_campaign_ctr(ads),
        "user_timeline": user_timeline(ads),
        "daily_advertiser_spend": daily_advertiser_spend(ads),
        "daily_region_spend": daily_region_spend(ads),
        "daily_user_clicks": daily_user_clicks(ads),
    }


def day_range(col: str, day: dt.date, days: int = 1) -> Column:
    """Times on ``day`` and the days after it, ``days`` in all."""
    lo = F.lit(dt.datetime.combine(day, dt.time())).cast("timestamp_ntz")
    hi = F.lit(dt.datetime.combine(day + dt.timedelta(days=days), dt.time())).cast("timestamp_ntz")
    return (F.col(col) >= lo) & (F.col(col) < hi)


def campaign_ctr_on_date(ads: Ads, campaign_name: str = CTR_CAMPAIGN, day: dt.date = CTR_DATE) -> DataFrame:
    """One campaign name's ctr on one impression day, rounded half up to 2 places.

    The day becomes a ``ts`` range and the name a filter on the campaign
    dimension, so only that day's impressions of that name are aggregated.
    """
    ids = ads.campaigns.where(F.col("campaign_name") == campaign_name).select("campaign_id")
    events = ads.events.where(day_range("ts", day)).join(ids, "campaign_id", "left_semi")
    return (
        events.agg(F.count(F.lit(1)).alias("impressions"), F.count("click_ts").alias("clicks"))
        .where(F.col("impressions") > 0)
        .select(F.lit(campaign_name).alias("campaign_name"), percent_half_up("clicks", "impressions").alias("ctr"))
    )


def user_recent_timeline(timeline: DataFrame, n: int = 10) -> DataFrame:
    """Each user's ``n`` latest timeline rows (ts descending, ties by event_id)."""
    return top_n_per_key(timeline, ["user_id"], n, [F.desc("ts"), F.asc("event_id")])


def trailing_window(as_of: dt.date, days: int = TRAILING_DAYS) -> Column:
    """Dates ``as_of - days`` through ``as_of - 1``, both included."""
    first = as_of - dt.timedelta(days=days)
    last = as_of - dt.timedelta(days=1)
    return (F.col("date") >= F.lit(first)) & (F.col("date") <= F.lit(last))


def top_advertisers_30d(daily_spend: DataFrame, as_of: dt.date = AS_OF, n: int = 5) -> DataFrame:
    """The ``n`` advertisers with the most spend in the trailing window, ties by name descending."""
    spend = (
        daily_spend.where(trailing_window(as_of))
        .groupBy("advertiser_name")
        .agg(F.sum("cost").alias("spend"))
    )
    return top_n(spend, n, [F.desc_nulls_last("spend"), F.desc("advertiser_name")])


def top_region_advertisers_30d(daily_region: DataFrame, as_of: dt.date = AS_OF, n: int = 5) -> DataFrame:
    """Per region, the ``n`` advertisers with the most spend in the trailing window."""
    spend = (
        daily_region.where(trailing_window(as_of))
        .groupBy("region", "advertiser_name")
        .agg(F.sum("cost").alias("spend"))
    )
    return top_n_per_key(spend, ["region"], n, [F.desc_nulls_last("spend"), F.desc("advertiser_name")])


def top_clickers_30d(daily_clicks: DataFrame, as_of: dt.date = AS_OF, n: int = 10) -> DataFrame:
    """The ``n`` users with the most clicks in the trailing window, ties by user_id text descending."""
    clicks = (
        daily_clicks.where(trailing_window(as_of)).groupBy("user_id").agg(F.sum("clicks").alias("clicks"))
    )
    return top_n(clicks, n, [F.desc("clicks"), F.desc("user_id")])


class RollupStore:
    """The rollup tables as Parquet under one folder.

    Daily tables are partitioned by ``date``. Writing a daily table replaces
    the dates present in the written rows and keeps all other dates' files;
    ``user_timeline`` is merged by event_id and clustered by user_id, newest
    first within a user, so a user's rows sit together in one file set.
    """

    DAILY = ("daily_campaign_ctr", "daily_advertiser_spend", "daily_region_spend", "daily_user_clicks")
    # Key columns after the date, by daily table: a busy date is range-split on them.
    DAILY_KEYS = {
        "daily_campaign_ctr": ["campaign_name"],
        "daily_advertiser_spend": ["advertiser_name"],
        "daily_region_spend": ["region", "advertiser_name"],
        "daily_user_clicks": ["user_id"],
    }

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def read(self, table: str) -> DataFrame:
        return read_table(self.spark, self.path(table))

    def write_daily(self, table: str, rows: DataFrame) -> None:
        replace_partitions(rows, self.path(table), "date", self.DAILY_KEYS[table])

    def write_timeline(self, rows: DataFrame) -> None:
        upsert_by_key(
            self.spark,
            rows,
            self.path("user_timeline"),
            ["event_id"],
            cluster_by=["user_id"],
            sort_by=[F.col("user_id"), F.desc("ts"), F.col("event_id")],
        )

    def build(self, ads: Ads) -> DataFrame:
        """Write all five tables from ``ads``; return (table, rows) read back from storage."""
        tables = rollups(ads)
        for name in self.DAILY:
            self.write_daily(name, tables[name])
        self.write_timeline(tables["user_timeline"])
        return self.row_counts()

    def row_counts(self) -> DataFrame:
        counts = [
            self.read(name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
            for name in ROLLUP_TABLES
            if table_exists(self.spark, self.path(name))
        ]
        out = counts[0]
        for c in counts[1:]:
            out = out.unionByName(c)
        return out


def refresh_daily_spend(store: RollupStore, tables: AdStore, delivery: int) -> None:
    """Recompute and replace ``daily_advertiser_spend`` for the dates that a delivery's events fall on.

    Every stored impression of a touched date is aggregated again, so late
    rows reopen their own past dates and costs are replaced, never added to.
    Other dates keep their files, and their events are not read.
    """
    if dates := tables.dates_of(delivery):
        affected = dataclasses.replace(tables.ads(), events=tables.events_on(dates))
        store.write_daily("daily_advertiser_spend", daily_advertiser_spend(affected))


def split_by_line_order(raw_events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split impression lines into the first ceil(n/2) distinct line numbers and the rest.

    The split point is found with a distributed numbering of the distinct
    line numbers; only their count reaches the Spark driver.
    """
    lines = raw_events.select("line_no").distinct()
    numbered = number_rows(lines, ["line_no"], "_rank")
    half = (numbered.count() + 1) // 2
    first_half = numbered.where(F.col("_rank") <= half).select("line_no")
    batch1 = raw_events.join(first_half, "line_no", "left_semi")
    batch2 = raw_events.join(first_half, "line_no", "left_anti")
    return batch1, batch2


def upsert_daily_rollups(spark: SparkSession, raw: RawAds, root: str) -> DataFrame:
    """Load impressions in two deliveries and keep the daily spend table right after each.

    Delivery one is the first half of the distinct lines; delivery two the
    rest, late rows included. After each load only the touched dates of
    ``daily_advertiser_spend`` are recomputed from the stored events and
    replaced.
    """
    ad_store = AdStore(spark, f"{root}/tables")
    rollup_store = RollupStore(spark, f"{root}/rollups")
    ad_store.load_campaigns(raw.campaigns)
    ad_store.load_users(raw.users)
    batch1, batch2 = split_by_line_order(raw.events)
    for delivery, batch in enumerate((batch1, batch2), 1):
        ad_store.load_events(batch, delivery)
        refresh_daily_spend(rollup_store, ad_store, delivery)
    return rollup_store.read("daily_advertiser_spend").select("date", "advertiser_name", "cost")
