"""Hand-worked answers: documents in pieces, numbered CSV lines and events narrowed before loading."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidemark.plans import ad_ingest, user_documents
from tidemark.session import job_dir, stored
from tidemark.sources.csv_files import read_numbered_lines
from tidemark.sources.keyed import missing_keys
from tidemark.sources.raw import RAW_SCHEMAS
from tidemark.sources.versions import VersionedTable

DAY = dt.datetime(2024, 2, 1)
EVENTS = "event_id string, user_id bigint, ts timestamp_ntz"


def _events(spark, rows):
    events = spark.createDataFrame(rows, EVENTS)
    types = {"campaign_id": "bigint", "min_age": "int", "max_age": "int", "click_ts": "timestamp_ntz"}
    missing = [c for c in user_documents.EVENT_FIELDS if c not in events.columns]
    return events.select("*", *(F.lit(None).cast(types.get(c, "string")).alias(c) for c in missing))


def test_a_day_is_cut_into_short_arrays_newest_first(spark):
    hours = [("a", 9), ("b", 9), ("c", 23), ("d", 0), ("e", 9)]
    rows = [(name, 1, DAY + dt.timedelta(hours=hour)) for name, hour in hours] + [("f", 2, DAY), ("g", 1, DAY - dt.timedelta(1))]
    chunks = user_documents.event_chunks(_events(spark, rows), size=2)
    found = {(r.user_id, r.date.day, r.chunk): [e.event_id for e in r.events] for r in chunks.collect()}
    assert found == {(1, 1, 1): ["c", "a"], (1, 1, 2): ["b", "e"], (1, 1, 3): ["d"], (2, 1, 1): ["f"], (1, 31, 1): ["g"]}
    whole = {r.user_id: [e.event_id for e in r.events] for r in user_documents.chunks_as_arrays(chunks).collect()}
    assert whole == {1: ["c", "a", "b", "e", "d", "g"], 2: ["f"]}


def test_an_append_rewrites_only_its_dates(spark):
    profiles = spark.createDataFrame([(1, 30, "Male", "UK", "Travel")], "user_id bigint, age int, gender string, location string, interests string")
    store = user_documents.DocumentStore(spark, job_dir(spark, "documents"))
    store.migrate(profiles, _events(spark, [("a", 1, DAY), ("b", 1, DAY + dt.timedelta(1))]))

    def files(day):
        return {f for f in store.chunks().inputFiles() if f"date=2024-02-0{day}" in f}

    before = files(1), files(2)
    store.append(_events(spark, [("a", 1, DAY), ("c", 1, DAY + dt.timedelta(1, 60)), ("x", 9, DAY)]))
    assert files(1) == before[0]
    assert files(2).isdisjoint(before[1])
    (document,) = store.read().collect()
    assert [e.event_id for e in document.events] == ["c", "b", "a"]


def test_chunks_are_cut_in_one_shuffle(spark):
    chunks = user_documents.event_chunks(_events(spark, [("a", 1, DAY)]))
    assert chunks._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1


def test_missing_keys_are_those_without_a_parent(spark):
    rows = spark.createDataFrame([(1,), (2,), (2,), (3,), (None,)], "user_id bigint")
    parents = spark.createDataFrame([(3, "a"), (3, "b"), (4, "c"), (None, "d")], "user_id bigint, name string")
    assert sorted(r.user_id for r in missing_keys(rows, "user_id", parents).collect()) == [1, 2]


def test_stored_files_are_compressed_well(spark):
    rows = spark.createDataFrame([(1, DAY.date())], "n int, day date")
    tables = [VersionedTable(spark, job_dir(spark, "table")) for _ in range(2)]
    tables[0].write(rows)
    tables[1].write(rows, "day")
    files = [file for found in (stored(rows, "rows"), *(table.read() for table in tables)) for file in found.inputFiles()]
    assert len(files) >= 3 and all(".zstd." in file for file in files)


def test_impressions_are_not_shuffled_by_campaign(spark):
    def one(schema, *values):
        return spark.createDataFrame([values], schema)

    ads = ad_ingest.Ads(
        one("campaign_id bigint, advertiser_id bigint, campaign_name string", 1, 2, "c"),
        one("advertiser_id bigint, advertiser_name string", 2, "a"),
        one("campaign_id bigint, min_age int, max_age int, interest_id int, location_id int", 1, 18, 30, 1, 1),
        one("user_id bigint", 5),
        one("user_id bigint, interest_id int", 5, 1),
        one("event_id string, campaign_id bigint, user_id bigint, device_id int, location_id int, ts timestamp_ntz, click_ts timestamp_ntz", "e", 1, 5, 1, 1, DAY, None),
    )
    events = user_documents.events_to_store(ads)
    assert "hashpartitioning" not in events._jdf.queryExecution().executedPlan().toString()
    assert events.collect() == user_documents.enriched_events(ads).collect() != []


def test_orphans_found_beforehand_settle_the_same_lines(spark):
    def line(event, user, number, time=DAY):
        return (event, "c", user, "Mobile", "UK", time, None, None, None, None, None, number)

    rows = [line("a", 9, 1), line("a", 1, 2), line("a", 1, 3), line("b", None, 4), line("c", 9, 5, None), line("d", 1, 6)]
    lines = spark.createDataFrame(rows, RAW_SCHEMAS["ad_events"])
    names = spark.createDataFrame([("c", 1)], "campaign_name string, campaign_id bigint")
    users = spark.createDataFrame([(1,), (2,)], "user_id bigint")
    found = ad_ingest.classify_events(lines, names, users, missing_keys(lines, "user_id", users))
    fates = {r.line_no: r.reason for r in found.collect()}
    assert fates == {1: "orphan_user", 2: None, 3: "duplicate_key", 4: None, 5: "no_time", 6: None}
    assert fates == {r.line_no: r.reason for r in ad_ingest.classify_events(lines, names, users).collect()}


def test_csv_lines_are_numbered_through_files_in_name_order(spark, tmp_path):
    header = "user,age,sex,place,likes,since\n"
    (tmp_path / "a.csv").write_text(header + '7,30,Male,"U\nK","",2024-01-02 03:04:05\n7,x,,"a ""b"" ", ,\n')
    (tmp_path / "b.csv").write_text(header)
    (tmp_path / "c.csv").write_text(header + "8,1,Other,UK,Travel,2024-01-02 00:00:00\n")
    rows = read_numbered_lines(spark, str(tmp_path), "ad_users").orderBy("line_no").collect()
    assert [tuple(r) for r in rows] == [
        (7, 30, "Male", "U\nK", "", dt.datetime(2024, 1, 2, 3, 4, 5), 1),
        (7, None, None, 'a "b" ', " ", None, 2),
        (8, 1, "Other", "UK", "Travel", dt.datetime(2024, 1, 2), 3),
    ]


def test_narrowing_keeps_all_lines_of_an_event(spark):
    def line(event, day, number):
        return (event, "c", 1, "Mobile", "UK", DAY + dt.timedelta(day), None, None, None, None, None, number)

    lines = spark.createDataFrame([line("a", 0, 1), line("a", 5, 2), line("b", 0, 3), line("c", 5, 4)], RAW_SCHEMAS["ad_events"])
    kept = ad_ingest.lines_of_matching_events(lines, F.col("ts") > F.lit(DAY).cast("timestamp_ntz"))
    assert sorted(r.line_no for r in kept.collect()) == [1, 2, 4]
