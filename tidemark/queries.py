"""Every query of the library as a function of (spark, data_dir).

``data_dir`` is a folder holding the raw tables as ``<name>.parquet``
(ad_campaigns, ad_users, ad_events, reviews, tweets, tweet_messages). Each
function reads what it needs, runs the query with its standard parameters
and returns a DataFrame. Queries that are whole jobs (loads, report files,
rollups, document collections, the streaming archive) write their tables
into a fresh folder under the session's shared checkpoint folder
(``spark.checkpoint.dir``) and return a summary read back from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans import (
    ad_ingest,
    ad_reach,
    ad_reports,
    ad_rollups,
    erasure,
    messages,
    review_periods,
    reviews,
    serving,
    statements,
    support,
    user_documents,
)
from tidemark.session import job_dir, stored
from tidemark.sources.csv_files import write_ordered_csv
from tidemark.sources.raw import read_raw, table_path
from tidemark.streaming import archive
from tidemark.streaming.ad_rollups import RollupStream
from tidemark.streaming.merged_days import MergedDays


#: Users who asked to be forgotten, in the erasure job.
ERASED_USERS = (1, 2, 3)
#: Records received before this time are archived and merged first.
FIRST_MERGE = dt.datetime(2024, 1, 4, 12)
#: First and last days of the long review rankings.
LONG_PERIODS = (
    (dt.date(2010, 3, 15), dt.date(2015, 10, 20)),
    (dt.date(2012, 1, 1), dt.date(2012, 12, 31)),
    (dt.date(2014, 2, 10), dt.date(2014, 4, 5)),
)


def _ads(spark: SparkSession, data_dir: str, events: Column | None = None) -> ad_ingest.Ads:
    """The loaded ad tables; ``events`` is a condition that the wanted impressions meet."""
    return ad_ingest.loaded_ads(spark, data_dir, events)


def _raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_raw(spark, data_dir, name)


# ---------------------------------------------------------------- ad ingest


def load_ad_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the campaign, advertiser, targeting and rejects tables; return the campaign table."""
    store = ad_ingest.AdStore(spark, job_dir(spark, "load_ad_campaigns"))
    store.load_campaigns(_raw(spark, data_dir, "ad_campaigns"))
    return store.read("campaigns")


def load_ad_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the user, user_interests and rejects tables; return the user table."""
    store = ad_ingest.AdStore(spark, job_dir(spark, "load_ad_users"))
    store.load_users(_raw(spark, data_dir, "ad_users"))
    return store.read("users")


def load_ad_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load parents, then impressions; return the stored event table."""
    store = ad_ingest.AdStore(spark, job_dir(spark, "load_ad_events"))
    store.load_all(ad_ingest.read_raw_ads(spark, data_dir))
    return store.read("events")


def reload_ad_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load impressions before the cut-off, then all of them twice; return the event table."""
    raw = ad_ingest.read_raw_ads(spark, data_dir)
    store = ad_ingest.AdStore(spark, job_dir(spark, "reload_ad_events"))
    store.load_campaigns(raw.campaigns)
    store.load_users(raw.users)
    cutoff = F.lit(ad_ingest.RELOAD_CUTOFF).cast("timestamp_ntz")
    store.load_events(raw.events.where(F.col("ts") < cutoff))
    store.load_events(raw.events)
    store.load_events(raw.events)
    return store.read("events")


def ad_load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the three ad files; return every rejected line as (source, line_no, reason)."""
    store = ad_ingest.AdStore(spark, job_dir(spark, "ad_load_rejects"))
    store.load_all(ad_ingest.read_raw_ads(spark, data_dir))
    return store.rejects().select("source", "line_no", "reason")


def unknown_dimension_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location, interest and device names that have no code and would be lost when loading."""
    raw = ad_ingest.read_raw_ads(spark, data_dir)
    return ad_ingest.unknown_names(raw.users, raw.campaigns, raw.events)


def normalize_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return ad_ingest.normalize_users(_raw(spark, data_dir, "ad_users"))


def user_interests(spark: SparkSession, data_dir: str) -> DataFrame:
    return ad_ingest.user_interests(_raw(spark, data_dir, "ad_users"))


def advertiser_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return ad_ingest.advertiser_dimension(_raw(spark, data_dir, "ad_campaigns"))


def normalize_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    return ad_ingest.normalize_campaigns(_raw(spark, data_dir, "ad_campaigns"))


def parse_targeting(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed, _ = ad_ingest.parse_targeting(_raw(spark, data_dir, "ad_campaigns"))
    return parsed


def normalize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return ad_ingest.normalize_events(_raw(spark, data_dir, "ad_events"), _raw(spark, data_dir, "ad_campaigns"))


def enforce_references(spark: SparkSession, data_dir: str) -> DataFrame:
    orphans, _ = ad_ingest.enforce_references(_raw(spark, data_dir, "ad_events"), _raw(spark, data_dir, "ad_users"))
    return orphans


def dedupe_first(spark: SparkSession, data_dir: str) -> DataFrame:
    return ad_ingest.dedupe_first(_raw(spark, data_dir, "ad_events"), _raw(spark, data_dir, "ad_users"))


# ---------------------------------------------------------------- ad reports


def ad_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ad files, write the seven standard reports as CSV, return (report, rows)."""
    root = job_dir(spark, "ad_report_files")
    store = ad_ingest.AdStore(spark, f"{root}/tables")
    store.load_all(ad_ingest.read_raw_ads(spark, data_dir))
    ads = store.ads()
    counts = []
    for name, report in ad_reports.standard_reports(ads).items():
        path = f"{root}/reports/{name}"
        write_ordered_csv(report, path)
        written = ad_reports.read_report(spark, path, report.schema)
        counts.append(written.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("report"), "rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return ad_reports.top_users(_ads(spark, data_dir))


def top_users_by_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return ad_reports.top_users_by_clicks(_ads(spark, data_dir))


def top_campaigns_by_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    return ad_reports.top_campaigns_by_ctr(
        _ads(spark, data_dir, ad_reports.ts_range("ts", ad_reports.FLAGSHIP_START, ad_reports.FLAGSHIP_END))
    )


def advertiser_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return ad_reports.advertiser_spend(
        _ads(spark, data_dir, ad_reports.ts_range("ts", ad_reports.SPEND_START, ad_reports.SPEND_END))
    )


def campaign_cpc_cpm(spark: SparkSession, data_dir: str) -> DataFrame:
    return ad_reports.campaign_cpc_cpm(_ads(spark, data_dir))


def revenue_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return ad_reports.revenue_by_location(_ads(spark, data_dir))


def budget_exhaustion(spark: SparkSession, data_dir: str) -> DataFrame:
    return ad_reports.budget_exhaustion(_ads(spark, data_dir))


def campaign_daily_budget_burn(spark: SparkSession, data_dir: str) -> DataFrame:
    return ad_reports.campaign_daily_budget_burn(_ads(spark, data_dir))


def campaign_targeting_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return ad_reports.campaign_targeting_fit(_ads(spark, data_dir))


def trailing_campaign_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Different users that each campaign reached in the 30 days before every date."""
    return ad_reach.trailing_campaign_reach(_ads(spark, data_dir).events)


def ctr_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    return ad_reports.ctr_by_device(_ads(spark, data_dir))


def campaign_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return ad_reports.campaign_performance(_ads(spark, data_dir))


def advertiser_total_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return ad_reports.advertiser_total_spend(_ads(spark, data_dir))


def user_engagements(spark: SparkSession, data_dir: str) -> DataFrame:
    return ad_reports.user_engagements(_ads(spark, data_dir))


def user_engagement_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return ad_reports.user_engagement_status(_ads(spark, data_dir), _raw(spark, data_dir, "ad_events"))


# ---------------------------------------------------------------- ad rollups


def build_ad_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ad files, write the five rollup tables, return (table, rows)."""
    root = job_dir(spark, "build_ad_rollups")
    store = ad_ingest.AdStore(spark, f"{root}/tables")
    store.load_all(ad_ingest.read_raw_ads(spark, data_dir))
    return ad_rollups.RollupStore(spark, f"{root}/rollups").build(store.ads())


def daily_campaign_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    return ad_rollups.daily_campaign_ctr(_ads(spark, data_dir))


def user_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return ad_rollups.user_timeline(_ads(spark, data_dir))


def daily_advertiser_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return ad_rollups.daily_advertiser_spend(_ads(spark, data_dir))


def daily_region_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return ad_rollups.daily_region_spend(_ads(spark, data_dir))


def daily_user_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return ad_rollups.daily_user_clicks(_ads(spark, data_dir))


def campaign_ctr_on_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return ad_rollups.campaign_ctr_on_date(_ads(spark, data_dir, ad_rollups.day_range("ts", ad_rollups.CTR_DATE)))


def user_recent_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return ad_rollups.user_recent_timeline(ad_rollups.user_timeline(_ads(spark, data_dir)))


def _trailing() -> Column:
    return ad_rollups.day_range("ts", ad_rollups.AS_OF - dt.timedelta(ad_rollups.TRAILING_DAYS), ad_rollups.TRAILING_DAYS)


def top_advertisers_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    return ad_rollups.top_advertisers_30d(ad_rollups.daily_advertiser_spend(_ads(spark, data_dir, _trailing())))


def top_region_advertisers_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    return ad_rollups.top_region_advertisers_30d(ad_rollups.daily_region_spend(_ads(spark, data_dir, _trailing())))


def top_clickers_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    return ad_rollups.top_clickers_30d(ad_rollups.daily_user_clicks(_ads(spark, data_dir, _trailing())))


def upsert_daily_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = ad_ingest.read_raw_ads(spark, data_dir)
    return ad_rollups.upsert_daily_rollups(spark, raw, job_dir(spark, "upsert_daily_rollups"))


def stream_ad_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load campaigns and users, stream the impressions; return the daily tables the stream keeps."""
    root = job_dir(spark, "stream_ad_rollups")
    tables = ad_ingest.AdStore(spark, f"{root}/tables")
    tables.load_campaigns(_raw(spark, data_dir, "ad_campaigns"))
    tables.load_users(_raw(spark, data_dir, "ad_users"))
    stream = RollupStream(spark, tables, f"{root}/rollups")
    stream.run(_streamed(data_dir, "ad_events"))
    return stream.daily_values()


def monthly_ad_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the events in two deliveries, each followed by the statements of its months; return the statements."""
    root = job_dir(spark, "monthly_ad_statements")
    raw = ad_ingest.read_raw_ads(spark, data_dir)
    tables = ad_ingest.AdStore(spark, f"{root}/tables")
    tables.load_campaigns(raw.campaigns)
    tables.load_users(raw.users)
    store = statements.StatementStore(tables, root)
    for delivery, events in enumerate(ad_rollups.split_by_line_order(raw.events), 1):
        store.add_delivery(events, delivery)
    return store.read()


def serve_stored_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the rollup and review tables, then answer every leaderboard and lookup from them alone."""
    root = job_dir(spark, "serve_stored_lookups")
    rollups = ad_rollups.RollupStore(spark, f"{root}/rollups")
    rollups.build(_stored_ads(spark, data_dir, root))
    raw = _raw(spark, data_dir, "reviews")
    reviews.review_keyed_load(spark, raw, f"{root}/reviews")
    reviews.review_document_load(spark, raw, f"{root}/reviews")
    return serving.ranked_answers(serving.stored_answers(rollups, f"{root}/reviews"))


def erase_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the ad tables, documents and rollups, then erase three users; return what went from each table."""
    root = job_dir(spark, "erase_users")
    tables = ad_ingest.AdStore(spark, f"{root}/tables")
    ads = _stored_ads(spark, data_dir, root)
    documents = user_documents.DocumentStore(spark, f"{root}/documents")
    documents.migrate(user_documents.user_profiles(ads), user_documents.events_to_store(ads))
    rollups = ad_rollups.RollupStore(spark, f"{root}/rollups")
    rollups.build(ads)
    return erasure.erase_users(tables, documents, rollups, ERASED_USERS)


# ---------------------------------------------------------------- user documents


def _stored_ads(spark: SparkSession, data_dir: str, root: str) -> ad_ingest.Ads:
    store = ad_ingest.AdStore(spark, f"{root}/tables")
    store.load_all(ad_ingest.read_raw_ads(spark, data_dir))
    return store.ads()


def migrate_user_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ad files, store the document collection; return it with events as JSON text."""
    root = job_dir(spark, "migrate_user_documents")
    ads = _stored_ads(spark, data_dir, root)
    store = user_documents.DocumentStore(spark, f"{root}/documents")
    store.migrate(user_documents.user_profiles(ads), user_documents.events_to_store(ads))
    return user_documents.documents_as_json(store.read())


def user_document_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the documents in two deliveries; return their pieces, events as JSON text."""
    root = job_dir(spark, "user_document_chunks")
    store = user_documents.store_in_two_deliveries(spark, _stored_ads(spark, data_dir, root), f"{root}/documents")
    return user_documents.documents_as_json(store.chunks())


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_documents.user_profiles(_ads(spark, data_dir))


def enriched_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_documents.enriched_events(_ads(spark, data_dir))


def append_user_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the documents in two deliveries; return them whole, events as JSON text."""
    root = job_dir(spark, "append_user_events")
    store = user_documents.store_in_two_deliveries(spark, _stored_ads(spark, data_dir, root), f"{root}/documents")
    return user_documents.documents_as_json(store.read())


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_documents.user_history(_ads(spark, data_dir, F.col("user_id") == user_documents.HISTORY_USER))


def export_user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the history document to a JSON file and return it as written."""
    doc = user_documents.export_user_history(_ads(spark, data_dir, F.col("user_id") == user_documents.HISTORY_USER))
    path = job_dir(spark, "export_user_history")
    user_documents.write_export(doc, path)
    return user_documents.read_export(spark, path)


def user_latest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_documents.user_latest_events(_ads(spark, data_dir))


def hourly_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_documents.hourly_clicks(
        _ads(spark, data_dir, ad_reports.ts_range("click_ts", user_documents.HOURLY_START, user_documents.HOURLY_END))
    )


def ad_fatigue(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_documents.ad_fatigue(_ads(spark, data_dir))


def top_user_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_documents.top_user_categories(_ads(spark, data_dir))


# ---------------------------------------------------------------- reviews


def _strict(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.clean_reviews_strict(_raw(spark, data_dir, "reviews"))


def _lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.clean_reviews_lenient(_raw(spark, data_dir, "reviews"))


def clean_reviews_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    return _strict(spark, data_dir)


def clean_reviews_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lenient(spark, data_dir)


def reviews_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.reviews_by_product(_strict(spark, data_dir))


def reviews_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.reviews_by_customer(_strict(spark, data_dir))


def reviewer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.reviewer_retention(reviews.reviews_by_customer(_strict(spark, data_dir)))


def daily_product_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.daily_product_reviews(_strict(spark, data_dir))


def daily_customer_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.daily_customer_reviews(_strict(spark, data_dir))


def product_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.product_reviews(reviews.reviews_by_product(_strict(spark, data_dir)))


def customer_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.customer_reviews(reviews.reviews_by_customer(_strict(spark, data_dir)))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.top_products(reviews.daily_product_reviews(_strict(spark, data_dir)))


def top_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.top_reviewers(reviews.daily_customer_reviews(_strict(spark, data_dir)))


def top_haters(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.top_haters(reviews.daily_customer_reviews(_strict(spark, data_dir)))


def top_backers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.top_backers(reviews.daily_customer_reviews(_strict(spark, data_dir)))


def review_keyed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.review_keyed_load(spark, _raw(spark, data_dir, "reviews"), job_dir(spark, "review_keyed_load"))


def review_document_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.review_document_load(spark, _raw(spark, data_dir, "reviews"), job_dir(spark, "review_document_load"))


def product_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.product_ratings(_lenient(spark, data_dir))


def customer_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.customer_review_counts(_lenient(spark, data_dir))


def monthly_product_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.monthly_product_reviews(_lenient(spark, data_dir))


def product_rating_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.product_rating_lookup(reviews.product_ratings(_lenient(spark, data_dir)))


def customer_count_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.customer_count_lookup(reviews.customer_review_counts(_lenient(spark, data_dir)))


def product_month_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.product_month_lookup(reviews.monthly_product_reviews(_lenient(spark, data_dir)))


# ---------------------------------------------------------------- messages


def publish_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every tweet to a topic folder; return (tweet_id, value) in publishing order."""
    encoded = messages.encode_tweet(_raw(spark, data_dir, "tweets"))
    topic = job_dir(spark, "publish_tweets")
    messages.publish_to_topic(encoded, topic)
    return messages.read_published(spark, topic)


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.decode_messages(_raw(spark, data_dir, "tweet_messages"))


def bucket_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.bucket_by_minute(_raw(spark, data_dir, "tweet_messages"))


def _streamed(data_dir: str, name: str) -> str:
    """A raw table as a file pattern, which a stream can read where the table is a single file."""
    return table_path(data_dir, name).replace(f"{name}.parquet", f"{name}.parque[t]")


def archive_messages_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming consumer over the received records until caught up; return the archive."""
    paths = archive.run_archive(spark, _streamed(data_dir, "tweet_messages"), job_dir(spark, "archive_messages_by_minute"))
    return archive.read_archive(spark, paths)


def archive_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming consumer; return the records it could not archive, with position and status."""
    paths = archive.run_archive(spark, _streamed(data_dir, "tweet_messages"), job_dir(spark, "archive_rejects"))
    return archive.read_rejects(spark, paths).select("topic_partition", "topic_offset", "status")


def compact_message_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the received records in two steps, merging the days after each; return the merged days."""
    root = job_dir(spark, "compact_message_archive")
    records = _raw(spark, data_dir, "tweet_messages")
    early = F.col("record_ts") < F.lit(FIRST_MERGE).cast("timestamp_ntz")
    for received in (records.where(early), records.where(~early)):
        received.write.mode("append").parquet(f"{root}/topic")
        days = MergedDays(spark, archive.run_archive(spark, f"{root}/topic", root))
        days.merge()
    return days.read()


def support_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support conversations rebuilt from reply links, and how soon support first answers."""
    return support.support_conversations(_raw(spark, data_dir, "tweets"))


def rank_long_review_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store review counts per day, month and year; return the rankings of three periods read from them."""
    store = review_periods.PeriodCounts(spark, job_dir(spark, "rank_long_review_periods"))
    clean = stored(reviews.clean_reviews_strict(_raw(spark, data_dir, "reviews")), "clean-reviews")
    store.replace_days("products", reviews.daily_product_reviews(clean))
    store.replace_days("customers", reviews.daily_customer_reviews(clean))
    return store.rank_periods(LONG_PERIODS, reviews.PERIOD_N)
