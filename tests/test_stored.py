"""Stored tables: whole versions, deliveries with their rejects, statements, lookups from stores, erased users, conversations.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
import re
import time
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from rows import sorted_rows
from tidemark import queries
from tidemark.plans import ad_ingest, ad_reports, ad_rollups, erasure, review_periods, reviews, serving, statements, support, user_documents
from tidemark.session import RELEASE_CONF, job_dir, stored
from tidemark.sources.keyed import replace_partitions, upsert_by_key
from tidemark.sources.raw import RAW_SCHEMAS, read_raw
from tidemark.sources.versions import VersionedTable

T0 = dt.datetime(2024, 2, 1, 10)


def _rows(df):
    return sorted_rows(df.columns, [tuple(r) for r in df.collect()])


# ---------------------------------------------------------------- intermediate results


def test_a_stored_result_keeps_no_shuffle_files(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled():
        return set(re.findall(r"shuffle_\d+", disk.getAllFiles().mkString("\n")))

    before, setting = shuffled(), spark.conf.get(RELEASE_CONF)
    counts = stored(spark.range(1000).groupBy(F.col("id") % 7).count(), "counts")
    until = time.monotonic() + 10
    while shuffled() - before and time.monotonic() < until:
        time.sleep(0.1)
    assert not shuffled() - before
    assert counts.agg(F.sum("count")).first()[0] == 1000
    assert spark.conf.get(RELEASE_CONF) == setting


# ---------------------------------------------------------------- versions


def test_a_stopped_write_leaves_the_old_table(spark, monkeypatch):
    path = job_dir(spark, "stopped")
    first = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "k int, v string")
    upsert_by_key(spark, first, path, ["k"])
    table = VersionedTable(spark, path)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(VersionedTable, "_publish", stop)
        with pytest.raises(KeyboardInterrupt):
            upsert_by_key(spark, spark.createDataFrame([(1, "new")], "k int, v string"), path, ["k"])
    assert _rows(table.read()) == _rows(first)
    assert len(table.superseded()) == 1
    upsert_by_key(spark, spark.createDataFrame([(1, "new")], "k int, v string"), path, ["k"])
    assert _rows(table.read()) == [(1, "new"), (2, "b"), (None, "c")]


def test_partitions_are_replaced_and_rows_deleted_alone(spark):
    path = job_dir(spark, "partitions")
    days = [dt.date(2024, 1, d) for d in (1, 2, 3)]
    rows = spark.createDataFrame([(day, n) for day in days for n in (1, 2)] + [(None, 1)], "day date, n int")
    replace_partitions(rows, path, "day", batch="first")
    table = VersionedTable(spark, path)

    def files(*of):
        rows = table.read().where(F.col("day").isin(*of)) if of else table.read()
        return {row.file for row in rows.select(F.col("_metadata.file_path").alias("file")).collect()}

    first, last = files(days[0], days[1]), files(days[2])
    replace_partitions(spark.createDataFrame([(days[1], 9)], "day date, n int"), path, "day", batch="second")
    replace_partitions(spark.createDataFrame([(days[1], 7)], "day date, n int"), path, "day", batch="second")
    assert _rows(table.read()) == sorted_rows(["day", "n"], [(days[0], 1), (days[0], 2), (days[1], 9), (days[2], 1), (days[2], 2), (None, 1)])
    assert files(days[2]) == last and files(days[0]) < first
    table.delete(F.col("n").isin(9, 2), "day")
    assert _rows(table.read()) == sorted_rows(["day", "n"], [(days[0], 1), (days[2], 1), (None, 1)])
    used = files()
    assert not used & (first | last)
    table.delete(F.col("n") == 5, "day")
    assert files() == used
    assert "PartitionFilters: [isnotnull(day" in table.read().where(F.col("day") == days[0])._jdf.queryExecution().toString()


# ---------------------------------------------------------------- deliveries


def _users(spark, ids):
    return spark.createDataFrame([(i, 30, "Male", "UK", "Gaming", T0, n) for n, i in enumerate(ids, 1)], RAW_SCHEMAS["ad_users"])


def _events(spark, rows):
    """Events from (event_id, campaign_name, user_id, ts, cost), in lines from 1."""
    lines = [(e, c, u, "Mobile", "UK", ts, D("1"), cost, False, None, D("0"), n) for n, (e, c, u, ts, cost) in enumerate(rows, 1)]
    return spark.createDataFrame(lines, RAW_SCHEMAS["ad_events"])


def _store(spark):
    store = ad_ingest.AdStore(spark, job_dir(spark, "deliveries"))
    campaigns = [
        (1, "Acme", "One", T0, T0, "Age 18-25, Fashion, UK", None, D("9"), D("9"), 1),
        (2, None, "Two", T0, T0, "Age 1x, Fashion, UK", None, D("9"), D("9"), 2),
    ]
    store.load_campaigns(spark.createDataFrame(campaigns, RAW_SCHEMAS["ad_campaigns"]))
    store.load_users(_users(spark, [1, 2, 10, 1]))
    return store


def test_every_line_of_every_delivery_is_stored_or_rejected(spark, monkeypatch):
    store = _store(spark)
    first = _events(spark, [("a", "One", 1, T0, D("1")), ("a", "One", 1, T0, D("2")), ("b", "One", 7, T0, D("1"))])
    second = _events(spark, [("c", "gone", None, T0, None), ("a", "One", 1, T0, D("3")), ("b", "One", 2, T0, D("4")), ("d", "One", 2, None, None)])
    store.load_events(first, 1)
    with monkeypatch.context() as patched:  # stopped after the events are stored
        patched.setattr(ad_ingest.AdStore, "_log", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            store.load_events(second, 2)
    for _ in range(2):
        store.load_events(second, 2)
        rejected = store.rejects().where("source = 'ad_events'").select("delivery", "line_no", "reason")
        assert _rows(rejected) == [(1, 2, "duplicate_key"), (1, 3, "orphan_user"), (2, 2, "duplicate_key"), (2, 4, "no_time")]
        assert _rows(store.stored_lines("events").select("event_id", "delivery", "line_no")) == [("a", 1, 1), ("b", 2, 3), ("c", 2, 1)]
        assert _rows(store.loads()) == [
            ("ad_campaigns", 1, 2, 2, 0, 0, 0, 1),
            ("ad_events", 1, 3, 1, 1, 0, 1, 0),
            ("ad_events", 2, 4, 2, 1, 1, 0, 0),
            ("ad_users", 1, 4, 3, 1, 0, 0, 0),
        ]


def test_a_late_event_changes_its_own_month_only(spark):
    tables = _store(spark)
    store = statements.StatementStore(tables, job_dir(spark, "statements"))
    march = dt.datetime(2024, 3, 31, 23, 59, 59)
    store.add_delivery(_events(spark, [("a", "One", 1, T0, D("1")), ("b", "One", 1, march, None), ("c", "Two", 1, T0, D("5"))]), 1)
    files = {r.month: r.file for r in store.read().select("month", F.col("_metadata.file_path").alias("file")).collect()}
    late = _events(spark, [("d", "One", None, T0, D("0.25")), ("a", "One", 1, T0, D("9"))])
    for _ in range(2):
        store.add_delivery(late, 2)
        assert _rows(store.read().select("month", "campaign_id", "impressions", "cost")) == [
            ("2024-02-01", 1, 2, 1.25),
            ("2024-03-01", 1, 1, None),
        ]
    after = {r.month: r.file for r in store.read().select("month", F.col("_metadata.file_path").alias("file")).collect()}
    assert {month for month in files if files[month] != after[month]} == {dt.date(2024, 2, 1)}
    days = tables.events_between(dt.date(2024, 3, 1), dt.date(2024, 3, 31))
    assert "PartitionFilters: [isnotnull(date" in days._jdf.queryExecution().toString()


def test_statements_add_up_to_the_advertisers_spend(spark, data_root):
    found = queries.monthly_ad_statements(spark, f"{data_root}/odd").where("month = '2024-01-01'")
    spend = found.groupBy("advertiser_name").agg(F.round(F.sum("cost"), 2).alias("spend"))
    ads = ad_ingest.loaded_ads(spark, f"{data_root}/odd")
    expected = ad_reports.advertiser_spend(ads)
    assert _rows(spend) == _rows(expected.select(*[c for c in expected.columns if c in ("advertiser_name",)], expected.columns[-1]))


# ---------------------------------------------------------------- serving and erasing


@pytest.fixture(scope="module")
def served(spark, data_root):
    """All stores over the odd tables."""
    root, folder = job_dir(spark, "served"), f"{data_root}/odd"
    tables = ad_ingest.AdStore(spark, f"{root}/tables")
    tables.load_all(ad_ingest.read_raw_ads(spark, folder))
    rollups = ad_rollups.RollupStore(spark, f"{root}/rollups")
    rollups.build(tables.ads())
    raw = read_raw(spark, folder, "reviews")
    reviews.review_keyed_load(spark, raw, root)
    reviews.review_document_load(spark, raw, root)
    return tables, rollups, root, folder


def test_stored_answers_equal_the_queries_over_raw_tables(spark, served):
    _, rollups, root, folder = served
    answers = serving.stored_answers(rollups, root)
    for name, answer in answers.items():
        expected = getattr(queries, name)(spark, folder)
        assert _rows(answer.select(*expected.columns)) == _rows(expected), name
    for name, key in (("top_advertisers_30d", "date"), ("top_products", "review_date"), ("campaign_ctr_on_date", "date")):
        assert f"PartitionFilters: [isnotnull({key}" in answers[name]._jdf.queryExecution().toString(), name
    assert "EqualTo(product_id," in answers["product_reviews"]._jdf.queryExecution().toString()
    ranked = serving.ranked_answers(answers)
    assert ranked.groupBy("lookup", "region", "rank").count().where("count > 1").isEmpty()
    assert ranked.count() == sum(answer.count() for answer in answers.values())


def test_erased_users_are_in_no_file_in_use(spark, served):
    tables, rollups, root, _ = served
    documents = user_documents.DocumentStore(spark, f"{root}/documents")
    ads = tables.ads()
    documents.migrate(user_documents.user_profiles(ads), user_documents.enriched_events(ads))
    stored = [tables.read("users"), tables.read("user_interests"), tables.read("events"), rollups.read("user_timeline"),
              rollups.read("daily_user_clicks"), documents.profiles(), documents.chunks()]
    ids = F.col("user_id").cast("string").isin("1", "2", "3")
    expected = [_rows(table.where(~F.coalesce(ids, F.lit(False)))) for table in stored]
    counts = {row["table"]: (row["removed"], row["kept"]) for row in erasure.erase_users(tables, documents, rollups, [1, 2, 3]).collect()}
    left = [tables.read("users"), tables.read("user_interests"), tables.read("events"), rollups.read("user_timeline"),
            rollups.read("daily_user_clicks"), documents.profiles(), documents.chunks()]
    assert [_rows(table) for table in left] == expected
    assert counts["events"] == (stored[2].count() - left[2].count(), left[2].count()) and counts["events"][0] > 0
    assert all(row["removed"] == 0 for row in erasure.erase_users(tables, documents, rollups, [1, 2, 3]).collect())


# ---------------------------------------------------------------- long periods


def test_long_periods_are_made_of_few_pieces():
    rng = random.Random(1)
    for _ in range(200):
        start = dt.date(2010, 1, 1) + dt.timedelta(rng.randrange(1500))
        end = start + dt.timedelta(rng.choice([0, 30, 364, rng.randrange(1500)]))
        pieces = review_periods.period_pieces(start, end)
        days = [day.isoformat() for day in (start + dt.timedelta(i) for i in range((end - start).days + 1))]
        assert [sum(day.startswith(piece) for piece in pieces) for day in days] == [1] * len(days)
        assert sum(len(piece) == 10 for piece in pieces) <= 62
    assert review_periods.period_pieces(dt.date(2012, 1, 1), dt.date(2012, 12, 31)) == ["2012"]


def test_rankings_from_stored_periods_equal_those_from_days(spark, data_root):
    store = review_periods.PeriodCounts(spark, job_dir(spark, "periods"))
    clean = reviews.clean_reviews_strict(read_raw(spark, f"{data_root}/odd", "reviews"))
    products, customers = reviews.daily_product_reviews(clean), reviews.daily_customer_reviews(clean)
    day = F.lit("2014-02-20").cast("date")
    # One day's counts are wrong at first and replaced later.
    store.replace_days("products", products.withColumn("reviews", F.when(F.col("review_date") == day, 99).otherwise(F.col("reviews"))))
    store.replace_days("products", products.where(F.col("review_date") == day))
    store.replace_days("customers", customers)
    for start, end in queries.LONG_PERIODS:
        for name in review_periods.RANKINGS:
            expected = getattr(reviews, name)(products if name == "top_products" else customers, start, end, 10)
            found = store.top(name, start, end, 10)
            assert [tuple(row) for row in found.collect()] == [tuple(row) for row in expected.collect()], (start, name)


# ---------------------------------------------------------------- conversations


def test_conversations_by_brute_force(spark):
    rng = random.Random(6)
    ids = rng.sample(range(1, 400), 150)
    rows = []
    for i in ids:
        other = rng.choice([*ids, 999, i])
        reply = rng.choice([None, "", str(other), f"{other}.0", f"{other}.5", "x"])
        at = T0 + dt.timedelta(seconds=rng.randint(0, 5000))
        written = rng.choice([at.strftime("Xxx %b %d %H:%M:%S +0000 %Y").replace("Xxx", "Mon"), None, "soon"])
        rows.append((str(i), "a", rng.choice(["True", "False"]), written, "t", "5", reply, at if written and written[0] == "M" else None))
    group = {i: i for i in ids}
    for _ in ids:
        for tweet_id, *_, reply, _at in rows:
            number = (reply or "").removesuffix(".0")
            if number.isdigit() and int(number) in group:
                a, b = int(tweet_id), int(number)
                group[a] = group[b] = min(group[a], group[b])
    expected = []
    for name in set(group.values()):
        said = [row for row in rows if group[int(row[0])] == name]
        asked = min((row[7] for row in said if row[2] == "True" and row[7]), default=None)
        answers = [row[7] for row in said if asked and row[2] == "False" and row[7] and row[7] >= asked]
        expected.append((str(name), len(said), asked, int((min(answers) - asked).total_seconds()) if answers else None))
    tweets = spark.createDataFrame([row[:7] for row in rows], RAW_SCHEMAS["tweets"])
    found = support.support_conversations(tweets)
    assert _rows(found) == sorted_rows(found.columns, expected)


def test_tweet_times_are_read_with_their_offset(spark):
    from tidemark.functions.text import parse_tweet_time

    texts = ["Tue Oct 31 22:10:47 +0000 2017", "Mon Oct 31 22:10:47 -0130 2017", "Tue Feb 30 22:10:47 +0000 2017", "Tue Oct 31 22:10:60 +0000 2017"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_tweet_time("t")).collect()
    assert [row[0] for row in rows] == [dt.datetime(2017, 10, 31, 22, 10, 47), dt.datetime(2017, 10, 31, 23, 40, 47), None, None]
