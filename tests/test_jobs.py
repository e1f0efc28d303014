"""Whole jobs: keyed loads, reruns, report files, CSV round trips and the message archive.

These jobs write tables, so their results are checked against what must hold
for any input: exact round trips, unchanged tables after a rerun, and hand-
worked answers on a few built rows.
"""

from __future__ import annotations

import datetime as dt
import decimal
import uuid

import pytest
from pyspark.sql import functions as F

from rows import sorted_rows
from tidemark.plans import ad_ingest, ad_reports, ad_rollups, reviews
from tidemark.session import job_dir
from tidemark.sources.csv_files import WRITE_OPTIONS, read_ordered_csv, read_review_export, read_tweet_file, write_ordered_csv
from tidemark.sources.keyed import read_table, write_table
from tidemark.sources.raw import RAW_SCHEMAS, read_raw
from tidemark.streaming import archive


def _rows(df):
    return sorted_rows(df.columns, [tuple(r) for r in df.collect()])


def _snapshot(spark, root, names):
    return {n: _rows(read_table(spark, f"{root}/{n}")) for n in names}


# ---------------------------------------------------------------- built ad lines

T0 = dt.datetime(2024, 2, 1, 10, 0, 0)
D = decimal.Decimal


def _built_ads(spark):
    campaigns = spark.createDataFrame(
        [
            (1, "Advertiser_1", "Campaign_1", T0, T0, "Age 18-25, Fashion, UK", "300x250", D("100.00"), D("50.00"), 1),
            (2, "Advertiser_2", "Campaign_2", T0, T0, "Age 18-25, Gaming, USA", "300x250", D("100.00"), D("50.00"), 2),
            (1, "Advertiser_9", "Campaign_9", T0, T0, "Age 18-25, Gaming, USA", "300x250", D("1.00"), D("1.00"), 3),
        ],
        RAW_SCHEMAS["ad_campaigns"],
    )
    users = spark.createDataFrame(
        [
            (10, 30, "Male", "UK", "Fashion, Gaming", T0, 1),
            (11, 40, "Female", "USA", "Travel", T0, 2),
            (10, 99, "Other", "India", "Health", T0, 3),
            (11, 40, "Female", "USA", "Travel", T0, 2),
        ],
        RAW_SCHEMAS["ad_users"],
    )
    ev = "event_id, campaign_name, user_id, device, location, ts, bid_amount, ad_cost, was_clicked, click_ts, ad_revenue, line_no"
    cost = D("0.500000")
    events = spark.createDataFrame(
        [
            ("e1", "Campaign_1", 10, "Mobile", "UK", T0, cost, cost, True, T0, D("0"), 1),
            ("e1", "Campaign_1", 10, "Mobile", "UK", T0, cost, cost, True, T0, D("0"), 1),
            ("e1", "Campaign_2", 11, "Desktop", "USA", T0, cost, D("9"), False, None, D("0"), 4),
            ("e2", "campaign_1", 11, "Smart TV", "France", T0, cost, cost, False, None, D("0"), 2),
            ("e3", "Campaign_2", 77, "Mobile", "UK", T0, cost, cost, False, None, D("0"), 3),
            ("e4", "Campaign_2", None, "Tablet", None, T0, cost, cost, False, None, D("0"), 5),
            ("e5", "Campaign_2", 11, "Tablet", "UK", None, cost, cost, False, None, D("0"), 6),
            ("e5", "Campaign_2", 11, "Tablet", "UK", T0, cost, cost, False, None, D("0"), 7),
        ],
        RAW_SCHEMAS["ad_events"],
    ).select(*[c.strip() for c in ev.split(",")])
    return ad_ingest.RawAds(campaigns, users, events)


def test_ad_store_keys_rejects_and_rerun(spark):
    store = ad_ingest.AdStore(spark, job_dir(spark, "test_ad_store"))
    raw = _built_ads(spark)
    store.load_all(raw)
    events = {r.event_id: r for r in store.read("events").collect()}
    assert sorted(events) == ["e1", "e2", "e4", "e5"]
    assert events["e1"].campaign_id == 1 and events["e1"].ad_cost == D("0.5")
    assert events["e2"].campaign_id is None and events["e2"].device_id is None and events["e2"].location_id is None
    assert events["e4"].user_id is None
    users = {r.user_id: r.age for r in store.read("users").collect()}
    assert users == {10: 30, 11: 40}
    assert {r.campaign_id: r.campaign_name for r in store.read("campaigns").collect()} == {1: "Campaign_1", 2: "Campaign_2"}
    rejected = sorted((r.source, r.line_no, r.reason) for r in store.rejects().collect())
    assert rejected == [
        ("ad_campaigns", 3, "duplicate_key"),
        ("ad_events", 3, "orphan_user"),
        ("ad_events", 4, "duplicate_key"),
        ("ad_events", 6, "no_time"),
        ("ad_users", 3, "duplicate_key"),
    ]
    before = _snapshot(spark, store.root, [*ad_ingest.AdStore.TABLES, "rejects"])
    store.load_all(raw)
    assert _snapshot(spark, store.root, [*ad_ingest.AdStore.TABLES, "rejects"]) == before


def test_lazy_and_stored_loads_agree(spark, data_root):
    raw = ad_ingest.read_raw_ads(spark, f"{data_root}/odd")
    store = ad_ingest.AdStore(spark, job_dir(spark, "test_lazy_vs_stored"))
    store.load_all(raw)
    lazy = ad_ingest.load_ads(raw)
    for name in ad_ingest.AdStore.TABLES:
        assert _rows(store.read(name).select(*getattr(lazy, name).columns)) == _rows(getattr(lazy, name)), name


# ---------------------------------------------------------------- reruns


def test_rollup_build_is_repeatable(spark, data_root):
    ads = ad_ingest.loaded_ads(spark, f"{data_root}/odd")
    store = ad_rollups.RollupStore(spark, job_dir(spark, "test_rollups"))
    first = _rows(store.build(ads))
    before = _snapshot(spark, store.root, ad_rollups.ROLLUP_TABLES)
    assert _rows(store.build(ads)) == first
    assert _snapshot(spark, store.root, ad_rollups.ROLLUP_TABLES) == before
    for name in ad_rollups.ROLLUP_TABLES:
        want = _rows(ad_rollups.rollups(ads)[name])
        got = store.read(name).select(*ad_rollups.rollups(ads)[name].columns)
        assert _rows(got) == want, name


def test_review_keyed_load_is_repeatable(spark, data_root):
    raw = read_raw(spark, f"{data_root}/odd", "reviews")
    root = job_dir(spark, "test_review_keyed")
    first = _rows(reviews.review_keyed_load(spark, raw, root))
    before = _snapshot(spark, root, reviews.KEYED_TABLES)
    assert _rows(reviews.review_keyed_load(spark, raw, root)) == first
    assert _snapshot(spark, root, reviews.KEYED_TABLES) == before


# ---------------------------------------------------------------- files


def test_report_files_round_trip(spark, data_root):
    ads = ad_ingest.loaded_ads(spark, f"{data_root}/odd")
    root = job_dir(spark, "test_reports")
    for name, report in ad_reports.standard_reports(ads).items():
        path = f"{root}/{name}"
        write_ordered_csv(report, path)
        back = ad_reports.read_report(spark, path, report.schema)
        assert [tuple(r) for r in back.collect()] == [tuple(r) for r in report.collect()], name


def _empty_as_null(df):
    """CSV writes an empty string and a missing value alike; both read back as NULL."""
    return df.select(
        *[F.nullif(F.col(c), F.lit("")).alias(c) if t == "string" else F.col(c) for c, t in df.dtypes]
    )


def test_review_export_csv_round_trip(spark, data_root):
    raw = read_raw(spark, f"{data_root}/odd", "reviews")
    path = job_dir(spark, "test_review_csv")
    raw.write.options(**WRITE_OPTIONS).csv(path)
    back = read_review_export(spark, path)
    assert _rows(back) == _rows(_empty_as_null(raw))


def test_review_export_is_read_by_header_name(spark, data_root):
    raw = read_raw(spark, f"{data_root}/odd", "reviews")
    path = job_dir(spark, "test_review_csv_reordered")
    raw.select(*reversed(raw.columns)).write.options(**WRITE_OPTIONS).csv(path)
    back = read_review_export(spark, path)
    assert back.columns == raw.columns
    assert _rows(back) == _rows(_empty_as_null(raw))


def test_tweet_file_csv_round_trip(spark, data_root):
    raw = read_raw(spark, f"{data_root}/odd", "tweets")
    path = job_dir(spark, "test_tweet_csv")
    raw.write.options(**WRITE_OPTIONS).csv(path)
    assert _rows(read_tweet_file(spark, path)) == _rows(_empty_as_null(raw))


# ---------------------------------------------------------------- message archive


def test_archive_resumes_after_a_restart(spark, data_root):
    """Records arriving in two deliveries, with a restart between, are archived exactly once."""
    records = read_raw(spark, f"{data_root}/odd", "tweet_messages")
    cut = records.select(F.percentile_approx("topic_offset", 0.5).alias("m")).first().m
    topic = job_dir(spark, "test_topic")
    records.where(F.col("topic_offset") <= cut).write.parquet(f"{topic}/part-a")
    root = job_dir(spark, "test_archive")
    archive.run_archive(spark, f"{topic}/*", root)
    records.where(F.col("topic_offset") > cut).write.parquet(f"{topic}/part-b")
    paths = archive.run_archive(spark, f"{topic}/*", root)
    archive.run_archive(spark, f"{topic}/*", root)

    whole = job_dir(spark, "test_topic_whole")
    records.write.parquet(f"{whole}/all")
    once = archive.run_archive(spark, f"{whole}/*", job_dir(spark, "test_archive_whole"))
    got = archive.read_archive(spark, paths)
    assert got.count() > 0
    assert _rows(got) == _rows(archive.read_archive(spark, once))
    assert _rows(archive.read_rejects(spark, paths)) == _rows(archive.read_rejects(spark, once))


@pytest.mark.parametrize("n", [0, -3])
def test_leaderboards_reject_bad_sizes(spark, data_root, n):
    strict = reviews.clean_reviews_strict(read_raw(spark, f"{data_root}/odd", "reviews"))
    with pytest.raises(ValueError):
        reviews.top_products(reviews.daily_product_reviews(strict), n=n)


def test_ordered_csv_keeps_order_over_many_parts(spark):
    df = spark.range(5000).select(
        (F.col("id") * 7919 % 5003).alias("k"), F.concat(F.lit(" v "), F.col("id").cast("string")).alias("v")
    )
    ordered = df.orderBy(F.desc("k"), "v").repartitionByRange(6, F.desc("k"), "v").sortWithinPartitions(F.desc("k"), "v")
    path = job_dir(spark, "test_ordered_csv")
    write_ordered_csv(ordered, path)
    assert len([f for f in spark.read.text(path).inputFiles() if f.endswith(".csv")]) > 1
    back = read_ordered_csv(spark, path, "k long, v string")
    assert [tuple(r) for r in back.collect()] == [tuple(r) for r in df.orderBy(F.desc("k"), "v").collect()]


def test_document_store_is_found_again_and_appends_once(spark, data_root):
    from tidemark.plans import user_documents as U

    ads = ad_ingest.loaded_ads(spark, f"{data_root}/odd")
    root = job_dir(spark, "test_documents")
    events = U.enriched_events(ads)
    U.DocumentStore(spark, root).migrate(U.user_profiles(ads), events)
    reopened = U.DocumentStore(spark, root)
    first = _rows(U.documents_as_json(reopened.read()))
    assert first == _rows(U.documents_as_json(U.build_documents(U.user_profiles(ads), events)))
    files = set(reopened.chunks().inputFiles())
    reopened.append(events)
    assert set(U.DocumentStore(spark, root).chunks().inputFiles()) == files


def test_clustered_write_spreads_a_hot_key(spark):
    df = spark.range(30000).select(
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id")).alias("k"), "id"
    )
    path = job_dir(spark, "test_hot_key")
    write_table(df, path, cluster_by=["k"], sort_by=["k", "id"])
    stored = read_table(spark, path)
    files = stored.where("k = 1").select(F.col("_metadata.file_path")).distinct().count()
    assert files > 1
    assert _rows(stored) == _rows(df)
