"""Hand-worked answers: later campaign files, message records, exports, budgets, targeting and retention."""

from __future__ import annotations

import datetime as dt
import json
import os
import subprocess
import sys
from decimal import Decimal as D

from tidemark.plans import ad_ingest, ad_reports, messages, reviews, user_documents
from tidemark.session import job_dir
from tidemark.sources.raw import RAW_SCHEMAS
from tidemark.streaming import archive

T0 = dt.datetime(2024, 2, 1, 10, 0, 0)


def _campaigns(spark, rows):
    lines = [
        (key, name, f"Campaign_{key}", T0, T0, "Age 18-25, Fashion, UK", "300x250", D("100.00"), D("1.00"), line)
        for line, (key, name) in enumerate(rows, 1)
    ]
    return spark.createDataFrame(lines, RAW_SCHEMAS["ad_campaigns"])


def test_a_second_campaign_file_keeps_every_advertiser(spark):
    store = ad_ingest.AdStore(spark, job_dir(spark, "campaign-files"))
    store.load_campaigns(_campaigns(spark, [(1, "Acme"), (2, "Bolt")]))
    second = _campaigns(spark, [(3, "Corto"), (4, "Bolt"), (5, None), (6, "Corto"), (7, "Dune")])

    def owners():
        names = {r.advertiser_id: r.advertiser_name for r in store.read("advertisers").collect()}
        return {r.campaign_id: names.get(r.advertiser_id) for r in store.read("campaigns").collect()}, names

    expected = {1: "Acme", 2: "Bolt", 3: "Corto", 4: "Bolt", 5: None, 6: "Corto", 7: "Dune"}
    for _ in range(2):  # the second time changes nothing
        store.load_campaigns(second)
        assert owners() == (expected, {1: "Acme", 2: "Bolt", 3: "Corto", 4: "Dune"})


# Made-up records: valid ones, and ones spoilt on purpose.
TIME = "Mon Jan 01 00:00:07.070000 2024"
RECORDS = [
    (json.dumps({"created_at": TIME, "text": "a, \"b\"\n c "}), "ok"),
    (json.dumps({"created_at": TIME, "text": ""}), "ok"),
    (json.dumps({"created_at": TIME, "text": None}), "ok"),
    ("{'created_at': '" + TIME + "'}", "bad_json"),
    (json.dumps({"created_at": TIME}) + " junk", "bad_json"),
    (json.dumps({"created_at": TIME}) + "] x", "bad_json"),
    (json.dumps({"created_at": TIME}) + ", {}", "bad_json"),
    ('{"created_at": "' + TIME + '", "text": "a\tb"}', "bad_json"),
    (json.dumps({"created_at": TIME}) + "], {}", "bad_json"),
    (json.dumps({"created_at": TIME}) + ',"end":"end"}', "bad_json"),
    ('{"created_at": "' + TIME + '", "text": "", "a": 1, "a": {"a": 2, "a": 3}}', "ok"),
    ("[1]", "bad_json"),
    ("", "bad_json"),
    (None, "bad_json"),
    (json.dumps({"created_at": TIME + "\n"}), "bad_created_at"),
    (json.dumps({"text": "x"}), "no_created_at"),
]


def _topic(spark, path):
    rows = [(0, i, T0, value) for i, (value, _) in enumerate(RECORDS)]
    spark.createDataFrame(rows, RAW_SCHEMAS["tweet_messages"]).write.parquet(path)


def test_only_whole_json_objects_are_messages(spark, tmp_path):
    _topic(spark, str(tmp_path / "topic"))
    decoded = messages.decode_messages(messages.read_topic(spark, str(tmp_path / "topic")))
    assert {r.topic_offset: r.status for r in decoded.collect()} == {i: s for i, (_, s) in enumerate(RECORDS)}


def test_the_archive_tells_empty_text_from_none(spark, tmp_path):
    _topic(spark, str(tmp_path / "topic"))
    paths = archive.run_archive(spark, str(tmp_path / "topic"), str(tmp_path / "archive"))
    texts = [r.text for r in archive.read_archive(spark, paths).collect()]
    assert set(texts) == {"", None, 'a, "b"\n c '}
    assert len(texts) == 4


def test_an_exported_file_holds_the_returned_document(spark, tmp_path):
    document = '{"events":[{"event_id":"e1","click_ts":null}]}'
    path = str(tmp_path / "export")
    user_documents.write_export(spark.createDataFrame([(7, document)], "user_id bigint, json string"), path)
    assert [tuple(r) for r in user_documents.read_export(spark, path).collect()] == [(7, document)]
    (file,) = (tmp_path / "export" / "user_id=7").glob("part-*")
    assert json.loads(file.read_text()) == json.loads(document)


def _ads(spark, costs):
    """One campaign with a budget of 100, and events as (day, cost, user, clicked)."""
    events = [
        (f"e{i}", 1, user, 1, 1, dt.datetime(2024, 2, day, 12), None, cost, clicked, T0 if clicked else None, None)
        for i, (day, cost, user, clicked) in enumerate(costs)
    ]
    schema = (
        "event_id string, campaign_id bigint, user_id bigint, device_id int, location_id int, ts timestamp_ntz, "
        "bid_amount decimal(18,6), ad_cost decimal(18,6), was_clicked boolean, click_ts timestamp_ntz, "
        "ad_revenue decimal(18,6)"
    )
    frame = spark.createDataFrame
    return ad_ingest.Ads(
        frame([(1, "Campaign_1", D("100.00"))], "campaign_id bigint, campaign_name string, budget decimal(15,2)"),
        None,
        frame([(1, 18, 25, 2, 1)], "campaign_id bigint, min_age int, max_age int, interest_id int, location_id int"),
        frame([(1, 18, 1), (2, 25, 2), (3, None, 1)], "user_id bigint, age int, location_id int"),
        frame([(1, 2), (1, 3), (2, 2)], "user_id bigint, interest_id int"),
        frame(events, schema),
    )


def test_a_budget_is_passed_above_the_threshold_only(spark):
    ads = _ads(spark, [(1, None, 1, False), (2, D("79.995"), 1, False), (4, D("0.01"), 1, False), (4, None, 1, False)])
    rows = ad_reports.campaign_daily_budget_burn(ads).orderBy("date").collect()
    assert [(r.date.day, r.cost, r.spent, r.used_pct, r.passed) for r in rows] == [
        (1, None, None, None, False),
        (2, D("80.00"), D("80.00"), 80.0, False),
        (4, D("0.01"), D("80.01"), 80.01, True),
    ]


def test_impressions_fit_their_target_by_each_part(spark):
    ads = _ads(spark, [(1, None, 1, True), (1, None, 1, False), (1, None, 2, True), (2, None, 3, False), (2, None, None, True)])
    (row,) = ad_reports.campaign_targeting_fit(ads).collect()
    assert tuple(row) == (1, 4, 2, 3, 3, 3, 2, 1)


def test_customers_return_by_calendar_month(spark):
    days = [("a", "2014-01-31"), ("a", "2014-02-01"), ("a", "2014-02-09"), ("b", "2014-01-05"), ("b", "2015-01-01"), ("c", "2014-02-28")]
    rows = spark.createDataFrame([(c, dt.date.fromisoformat(d)) for c, d in days], "customer_id string, review_date date")
    found = {(str(r.cohort), r.months_later): r.customers for r in reviews.reviewer_retention(rows).collect()}
    assert found == {("2014-01-01", 0): 2, ("2014-01-01", 1): 1, ("2014-01-01", 12): 1, ("2014-02-01", 0): 1}


def test_names_without_a_code_are_counted_by_line(spark):
    users = spark.createDataFrame(
        [(1, 30, None, "France", "Cooking, Gaming,Cooking", T0, 1), (1, 30, None, "France", "Cooking", T0, 1), (2, 1, None, "", None, T0, 2)],
        RAW_SCHEMAS["ad_users"],
    )
    events = spark.createDataFrame(
        [("e", "c", 1, "mobile", "Germany ", T0, None, None, None, None, None, 5)], RAW_SCHEMAS["ad_events"]
    )
    campaigns = spark.createDataFrame(
        [(i, "a", "c", T0, T0, t, None, None, None, i) for i, t in enumerate(["Age 1-2, Cooking , UK", "Age 1-2, Chess"])],
        RAW_SCHEMAS["ad_campaigns"],
    )
    assert sorted(tuple(r) for r in ad_ingest.unknown_names(users, campaigns, events).collect()) == [
        ("ad_campaigns", "interest", "Cooking", 1),
        ("ad_events", "device", "mobile", 1),
        ("ad_events", "location", "Germany ", 1),
        ("ad_users", "interest", "Cooking", 1),
        ("ad_users", "location", "France", 1),
    ]


def test_a_local_session_needs_no_checkpoint_setting(data_root, tmp_path):
    code = (
        "import sys; from tidemark import queries, session\n"
        "spark = session.local_session(cores='2')\n"
        "assert not spark.conf.get('spark.checkpoint.dir', None)\n"
        "print('ROWS', queries.revenue_by_location(spark, sys.argv[1]).count(), queries.load_ad_events(spark, sys.argv[1]).count())"
    )
    env = {**os.environ, "SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": os.pathsep.join(filter(None, sys.path))}
    done = subprocess.run([sys.executable, "-c", code, f"{data_root}/sf0.001"], env=env, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
    assert "ROWS" in done.stdout
