"""Ad reports and lookups over the loaded ad tables.

Every report takes an :class:`~tidemark.plans.ad_ingest.Ads` (lazy or read
from a store) and returns a lazy DataFrame.

Plan shape. Facts are aggregated per campaign (or per campaign and day)
first, so the partial aggregation runs map-side and the join to the
campaign and advertiser dimensions sees one row per campaign instead of one
per impression. Money is summed exactly as decimals and rounded half up
once; ratios are computed as exact integer divisions (see
:mod:`tidemark.functions.numeric`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.functions.codes import decode
from tidemark.functions.numeric import decimal_ratio_half_up, money, percent, percent_half_up, ratio_half_up
from tidemark.functions.text import format_seconds
from tidemark.operators.ranking import top_n
from tidemark.plans.ad_ingest import Ads
from tidemark.sources.csv_files import read_ordered_csv

# Parameters of the standard reports.
FLAGSHIP_ADVERTISER = "Advertiser_1"
FLAGSHIP_START = dt.datetime(2024, 2, 1)
FLAGSHIP_END = dt.datetime(2024, 3, 1)
SPEND_START = dt.datetime(2024, 1, 1)
SPEND_END = dt.datetime(2024, 2, 1)
BUDGET_THRESHOLD = 80

PROFILE_COLUMNS = ["user_id", "age", "gender", "location", "interests", "signup_date", "total"]


def ts_range(col: str, start: dt.datetime, end: dt.datetime):
    return (F.col(col) >= F.lit(start).cast("timestamp_ntz")) & (F.col(col) < F.lit(end).cast("timestamp_ntz"))


def campaign_totals(events: DataFrame, *group: str) -> DataFrame:
    """Impressions, clicks and exact cost per campaign_id (and ``group`` columns)."""
    return (
        events.where(F.col("campaign_id").isNotNull())
        .groupBy("campaign_id", *group)
        .agg(
            F.count(F.lit(1)).alias("impressions"),
            F.count("click_ts").alias("clicks"),
            F.sum("ad_cost").alias("cost"),
        )
    )


def advertised_campaigns(ads: Ads) -> DataFrame:
    """(campaign_id, campaign_name, advertiser_id, advertiser_name) of campaigns with an advertiser."""
    return ads.campaigns.where(F.col("advertiser_id").isNotNull()).join(
        ads.advertisers, "advertiser_id"
    ).select("campaign_id", "campaign_name", "advertiser_id", "advertiser_name")


def interest_names(bridge: DataFrame) -> DataFrame:
    """(user_id, interests): the user's interest names, distinct, alphabetical, joined by ', '.

    ``bridge`` is the (user_id, interest_id) table; a user has at most eight
    rows, so the per-user collection is bounded.
    """
    return (
        bridge.select("user_id", decode("interest", "interest_id").alias("name"))
        .groupBy("user_id")
        .agg(F.array_join(F.array_sort(F.collect_set("name")), ", ").alias("interests"))
    )


def _profiles_of(ads: Ads, ranked: DataFrame) -> DataFrame:
    """Attach profiles to at most ten (user_id, total) rows; users lacking one drop."""
    users = ads.users.join(ranked, "user_id").where(F.col("location_id").isNotNull())
    interests = interest_names(ads.user_interests.join(ranked.select("user_id"), "user_id", "left_semi"))
    return (
        users.join(interests, "user_id")
        .select(
            "user_id",
            "age",
            "gender",
            decode("location", "location_id").alias("location"),
            "interests",
            F.date_format("signup_date", "yyyy-MM-dd").alias("signup_date"),
            "total",
        )
        .orderBy(F.desc("total"), "user_id")
    )


def top_users(ads: Ads, n: int = 10) -> DataFrame:
    """Profiles of the ``n`` users with the most impressions.

    The ranking is taken before the profile joins, so users without a loaded
    row, location or interest leave a gap instead of letting the next user in.
    """
    counts = ads.events.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("total"))
    ranked = top_n(counts, n, [F.desc("total"), F.asc("user_id")])
    return _profiles_of(ads, ranked)


def top_users_by_clicks(ads: Ads, n: int = 10) -> DataFrame:
    """Profiles of the ``n`` users with the most clicks; users without a click never rank."""
    counts = (
        ads.events.where(F.col("user_id").isNotNull() & F.col("click_ts").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("total"))
    )
    ranked = top_n(counts, n, [F.desc("total"), F.asc("user_id")])
    return _profiles_of(ads, ranked)


def top_campaigns_by_ctr(
    ads: Ads,
    advertiser_name: str = FLAGSHIP_ADVERTISER,
    start: dt.datetime = FLAGSHIP_START,
    end: dt.datetime = FLAGSHIP_END,
    n: int = 5,
) -> DataFrame:
    """One advertiser's ``n`` campaigns with the highest click-through rate in [start, end).

    The advertiser's campaign ids are found on the small dimension side
    first; the impressions are then filtered by time and semi-joined to those ids before aggregating per campaign id.
    """
    own = (
        ads.campaigns.join(ads.advertisers.where(F.col("advertiser_name") == advertiser_name), "advertiser_id")
        .select("campaign_id", "campaign_name")
    )
    events = ads.events.where(ts_range("ts", start, end)).join(own.select("campaign_id"), "campaign_id", "left_semi")
    totals = campaign_totals(events).join(own, "campaign_id")
    ranked = totals.select("campaign_id", "campaign_name", percent_half_up("clicks", "impressions").alias("ctr"))
    return top_n(ranked, n, [F.desc("ctr"), F.asc("campaign_id")])


def _spend_by_advertiser(ads: Ads, events: DataFrame) -> DataFrame:
    per_campaign = events.where(F.col("campaign_id").isNotNull()).groupBy("campaign_id").agg(F.sum("ad_cost").alias("cost"))
    return (
        per_campaign.join(advertised_campaigns(ads), "campaign_id")
        .groupBy("advertiser_id", "advertiser_name")
        .agg(money(F.sum("cost")).alias("spend"))
    )


def advertiser_spend(ads: Ads, start: dt.datetime = SPEND_START, end: dt.datetime = SPEND_END) -> DataFrame:
    """Ad cost per advertiser within [start, end), highest first."""
    spend = _spend_by_advertiser(ads, ads.events.where(ts_range("ts", start, end)))
    return spend.orderBy(F.desc_nulls_last("spend"), "advertiser_id")


def advertiser_total_spend(ads: Ads) -> DataFrame:
    """Lifetime ad cost of every advertiser with at least one impression."""
    return _spend_by_advertiser(ads, ads.events)


def campaign_cpc_cpm(ads: Ads) -> DataFrame:
    """Cost per click and per thousand impressions for every campaign with impressions."""
    totals = campaign_totals(ads.events).join(ads.campaigns.select("campaign_id", "campaign_name"), "campaign_id")
    return totals.select(
        "campaign_id",
        "campaign_name",
        decimal_ratio_half_up("cost", "clicks", 6, 2).alias("cpc"),
        decimal_ratio_half_up(F.col("cost") * F.lit(1000), "impressions", 6, 2).alias("cpm"),
    ).orderBy(F.desc_nulls_last("cpc"), "campaign_id")


def revenue_by_location(ads: Ads) -> DataFrame:
    """Ad revenue per impression location, highest first."""
    return (
        ads.events.where(F.col("location_id").isNotNull())
        .groupBy("location_id")
        .agg(money(F.sum("ad_revenue")).alias("revenue"))
        .select(decode("location", "location_id").alias("location"), "revenue")
        .orderBy(F.desc("revenue"), "location")
    )


def budget_exhaustion(ads: Ads, threshold: int = BUDGET_THRESHOLD) -> DataFrame:
    """Campaigns whose rounded cost is strictly above ``threshold`` percent of their budget."""
    totals = campaign_totals(ads.events).join(
        ads.campaigns.select("campaign_id", "campaign_name", "budget"), "campaign_id"
    )
    cost_cents = (money("cost") * F.lit(100)).cast("decimal(38,0)")
    budget_cents = (F.col("budget") * F.lit(100)).cast("decimal(38,0)")
    used = ratio_half_up(cost_cents * F.lit(100), budget_cents, 2)
    return (
        totals.where(F.col("budget").isNotNull() & (F.col("budget") != 0) & F.col("cost").isNotNull())
        .select("campaign_id", "campaign_name", used.alias("used_pct"))
        .where(F.col("used_pct") > F.lit(threshold))
        .select("campaign_id", "campaign_name", F.col("used_pct").cast("double").alias("used_pct"))
        .orderBy(F.desc("used_pct"), "campaign_id")
    )


def campaign_daily_budget_burn(ads: Ads, threshold: int = BUDGET_THRESHOLD) -> DataFrame:
    """Each campaign's spend up to each day with impressions, against its budget.

    Events are summed per campaign and day before the running sum, so a busy
    campaign brings one row per day to it.
    """
    daily = (
        ads.events.where(F.col("campaign_id").isNotNull())
        .groupBy("campaign_id", F.to_date("ts").alias("date"))
        .agg(F.sum("ad_cost").alias("cost"))
    )
    so_far = Window.partitionBy("campaign_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    spent_cents = (F.col("spent") * F.lit(100)).cast("decimal(38,0)")
    budget_cents = (F.col("budget") * F.lit(100)).cast("decimal(38,0)")
    used = ratio_half_up(spent_cents * F.lit(100), budget_cents, 2)
    return (
        daily.withColumn("spent", money(F.sum("cost").over(so_far)))
        .join(ads.campaigns.select("campaign_id", "campaign_name", "budget"), "campaign_id")
        .withColumn("used", used)
        .select(
            "campaign_id",
            "date",
            "campaign_name",
            money("cost").alias("cost"),
            "spent",
            "budget",
            F.col("used").cast("double").alias("used_pct"),
            F.coalesce(F.col("used") > F.lit(threshold), F.lit(False)).alias("passed"),
        )
    )


def campaign_targeting_fit(ads: Ads) -> DataFrame:
    """How many of each campaign's impressions reached users of the targeted age, interest and location.

    Impressions are counted per campaign and user first; the users' and
    targets' attributes then join those counts. A NULL on either side never
    fits.
    """
    shown = (
        ads.events.where(F.col("user_id").isNotNull())
        .groupBy("campaign_id", "user_id")
        .agg(F.count(F.lit(1)).alias("n"), F.count("click_ts").alias("clicked"))
    )
    interests = ads.user_interests.groupBy("user_id").agg(F.collect_set("interest_id").alias("interests"))
    people = ads.users.select("user_id", "age", F.col("location_id").alias("home")).join(interests, "user_id", "left")
    fits = {
        "age": F.col("age").between(F.col("min_age"), F.col("max_age")),
        "interest": F.array_contains("interests", F.col("interest_id")),
        "location": F.col("home") == F.col("location_id"),
    }
    joined = shown.join(ads.targeting, "campaign_id").join(people, "user_id", "left")

    def total(count: str, fit: Column) -> Column:
        return F.sum(F.when(fit, F.col(count)).otherwise(0))

    everything = fits["age"] & fits["interest"] & fits["location"]
    return joined.groupBy("campaign_id").agg(
        F.sum("n").alias("impressions"),
        F.sum("clicked").alias("clicks"),
        *(total("n", fit).alias(f"{name}_fit") for name, fit in fits.items()),
        total("n", everything).alias("on_target"),
        total("clicked", everything).alias("on_target_clicks"),
    )


def ctr_by_device(ads: Ads) -> DataFrame:
    """Click-through rate per device type, not rounded."""
    return (
        ads.events.where(F.col("device_id").isNotNull())
        .groupBy("device_id")
        .agg(F.count(F.lit(1)).alias("impressions"), F.count("click_ts").alias("clicks"))
        .select(decode("device", "device_id").alias("device_type"), percent("clicks", "impressions").alias("ctr"))
    )


def campaign_performance(ads: Ads) -> DataFrame:
    """Lifetime impressions, clicks, rounded CTR and cost per advertised campaign."""
    totals = campaign_totals(ads.events).join(
        advertised_campaigns(ads).select("campaign_id", "campaign_name"), "campaign_id"
    )
    return totals.select(
        "campaign_id",
        "campaign_name",
        percent_half_up("clicks", "impressions").alias("ctr"),
        "impressions",
        "clicks",
        money("cost").alias("cost"),
    )


def user_engagements(ads: Ads) -> DataFrame:
    """Every clicked impression of a known user, with campaign and advertiser names."""
    clicks = ads.events.where(F.col("user_id").isNotNull() & F.col("click_ts").isNotNull())
    return clicks.join(advertised_campaigns(ads), "campaign_id").select(
        "event_id",
        "user_id",
        format_seconds("click_ts").alias("click_ts"),
        "campaign_name",
        "advertiser_name",
    )


def user_engagement_status(ads: Ads, raw_events: DataFrame) -> DataFrame:
    """'not_found', 'no_clicks' or 'engaged' for every loaded or referenced user id."""
    asked = (
        ads.users.select("user_id")
        .unionByName(raw_events.where(F.col("user_id").isNotNull()).select("user_id"))
        .distinct()
    )
    known = ads.users.select("user_id", F.lit(True).alias("_known"))
    engaged = user_engagements(ads).select("user_id").distinct().withColumn("_engaged", F.lit(True))
    return (
        asked.join(known, "user_id", "left")
        .join(engaged, "user_id", "left")
        .select(
            "user_id",
            F.when(F.col("_known").isNull(), F.lit("not_found"))
            .when(F.col("_engaged").isNotNull(), F.lit("engaged"))
            .otherwise(F.lit("no_clicks"))
            .alias("status"),
        )
    )


def standard_reports(ads: Ads) -> dict[str, DataFrame]:
    """The seven standard reports with their default parameters, by name."""
    return {
        "top_users": top_users(ads),
        "top_campaigns_by_ctr": top_campaigns_by_ctr(ads),
        "advertiser_spend": advertiser_spend(ads),
        "campaign_cpc_cpm": campaign_cpc_cpm(ads),
        "revenue_by_location": revenue_by_location(ads),
        "budget_exhaustion": budget_exhaustion(ads),
        "ctr_by_device": ctr_by_device(ads),
    }


def read_report(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a report written as CSV parts back with its own schema, in its written order."""
    return read_ordered_csv(spark, path, schema)
