"""Readers for the raw input tables, with explicit schemas.

Each raw table is a Parquet dataset named ``<name>.parquet`` inside a data
folder. Reading with an explicit schema fixes the column types (timestamps
without a zone are TIMESTAMP_NTZ) and lets the scan prune columns and push
filters down without inferring anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_SCHEMAS = {
    "ad_campaigns": (
        "campaign_id bigint, advertiser_name string, campaign_name string, "
        "start_date timestamp_ntz, end_date timestamp_ntz, targeting string, ad_slot_size string, "
        "budget decimal(15,2), remaining_budget decimal(15,2), line_no bigint"
    ),
    "ad_users": (
        "user_id bigint, age int, gender string, location string, interests string, "
        "signup_date timestamp_ntz, line_no bigint"
    ),
    "ad_events": (
        "event_id string, campaign_name string, user_id bigint, device string, location string, "
        "ts timestamp_ntz, bid_amount decimal(18,6), ad_cost decimal(18,6), was_clicked boolean, "
        "click_ts timestamp_ntz, ad_revenue decimal(18,6), line_no bigint"
    ),
    "reviews": (
        "marketplace string, customer_id string, review_id string, product_id string, "
        "product_parent string, product_title string, product_category string, star_rating string, "
        "helpful_votes int, total_votes int, vine string, verified_purchase string, "
        "review_headline string, review_body string, review_date string"
    ),
    "tweets": (
        "tweet_id string, author_id string, inbound string, created_at string, text string, "
        "response_tweet_id string, in_response_to_tweet_id string"
    ),
    "tweet_messages": "topic_partition int, topic_offset bigint, record_ts timestamp_ntz, value string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(data_dir, name))
