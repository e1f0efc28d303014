"""Leaderboards and lookups answered from stored tables alone.

The rollup tables lie by date, so a period's ranking opens that period's files
only. The review tables are sorted by product or customer, so a lookup skips
the files and row groups of all others by their statistics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.numeric import percent_half_up
from tidemark.operators.ranking import number_rows
from tidemark.plans import ad_rollups, reviews
from tidemark.plans.ad_rollups import RollupStore
from tidemark.sources.keyed import read_table


def campaign_ctr_on_date(store: RollupStore) -> DataFrame:
    """The click-through rate of the standard campaign on the standard day, from that day's stored rows."""
    rows = store.read("daily_campaign_ctr").where(
        (F.col("date") == F.lit(ad_rollups.CTR_DATE)) & (F.col("campaign_name") == ad_rollups.CTR_CAMPAIGN)
    )
    return rows.select("campaign_name", percent_half_up("clicks", "impressions").alias("ctr"))


def stored_answers(store: RollupStore, review_root: str) -> dict[str, DataFrame]:
    """Every leaderboard and lookup with its standard parameters, by name, lazily over the stored tables.

    ``review_root`` holds the keyed review tables and the review summaries.
    """

    def table(name: str) -> DataFrame:
        return read_table(store.spark, f"{review_root}/{name}")

    return {
        "top_advertisers_30d": ad_rollups.top_advertisers_30d(store.read("daily_advertiser_spend")),
        "top_region_advertisers_30d": ad_rollups.top_region_advertisers_30d(store.read("daily_region_spend")),
        "top_clickers_30d": ad_rollups.top_clickers_30d(store.read("daily_user_clicks")),
        "top_products": reviews.top_products(table("daily_product_reviews")),
        "top_reviewers": reviews.top_reviewers(table("daily_customer_reviews")),
        "top_haters": reviews.top_haters(table("daily_customer_reviews")),
        "top_backers": reviews.top_backers(table("daily_customer_reviews")),
        "campaign_ctr_on_date": campaign_ctr_on_date(store),
        "product_rating_lookup": reviews.product_rating_lookup(table("product_ratings")),
        "customer_count_lookup": reviews.customer_count_lookup(table("customer_review_counts")),
        "product_month_lookup": reviews.product_month_lookup(table("monthly_product_reviews")),
        "product_reviews": reviews.product_reviews(table("reviews_by_product")),
        "customer_reviews": reviews.customer_reviews(table("reviews_by_customer")),
    }


#: By answer: the columns that name a row and give its value. The order is by value, then name, both descending.
_RANKED = {
    "top_advertisers_30d": ("advertiser_name", "spend"),
    "top_region_advertisers_30d": ("advertiser_name", "spend"),
    "top_clickers_30d": ("user_id", "clicks"),
    "top_products": ("product_id", "reviews"),
    "top_reviewers": ("customer_id", "reviews"),
    "top_haters": ("customer_id", "reviews"),
    "top_backers": ("customer_id", "reviews"),
    "campaign_ctr_on_date": ("campaign_name", "ctr"),
    "product_rating_lookup": ("product_id", "average_rating"),
    "customer_count_lookup": ("customer_id", "reviews"),
    "product_month_lookup": ("product_id", "reviews"),
}
#: Lists of any length: their order, which also is unique, and the column with the value.
_LISTED = {
    "product_reviews": (["star_rating", "review_id"], "star_rating"),
    "customer_reviews": (["review_date", "review_id"], "star_rating"),
}


def ranked_answers(answers: dict[str, DataFrame]) -> DataFrame:
    """All answers as rows of (lookup, region, rank, name, value), ranks counting from 1 in each answer's order."""

    def row(lookup: str, region: Column, name: str, value: str) -> list[Column]:
        return [
            F.lit(lookup).alias("lookup"),
            region.alias("region"),
            F.col("rank").cast("int").alias("rank"),
            F.col(name).alias("name"),
            F.col(value).cast("double").alias("value"),
        ]

    found = []
    for lookup, (name, value) in _RANKED.items():
        rows = answers[lookup]
        region = F.col("region") if "region" in rows.columns else F.lit("")
        order = Window.partitionBy(region).orderBy(F.desc_nulls_last(value), F.desc(name))  # a few rows per region
        found.append(rows.withColumn("rank", F.row_number().over(order)).select(*row(lookup, region, name, value)))
    for lookup, (order, value) in _LISTED.items():
        found.append(number_rows(answers[lookup], order, "rank").select(*row(lookup, F.lit(""), "review_id", value)))
    rows = found[0]
    for more in found[1:]:
        rows = rows.unionByName(more)
    return rows
