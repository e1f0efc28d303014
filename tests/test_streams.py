"""Stored tables that streams keep: daily ad tables and the merged message archive, over stops and late rows.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import random
from decimal import Decimal as D

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from rows import sorted_rows
from tidemark.plans import ad_ingest, ad_reach, ad_rollups
from tidemark.plans.messages import TOPIC_SCHEMA
from tidemark.session import job_dir
from tidemark.sources.raw import RAW_SCHEMAS
from tidemark.sources.versions import VersionedTable
from tidemark.streaming import archive
from tidemark.streaming.ad_rollups import RollupStream
from tidemark.streaming.merged_days import MergedDays

DAY = dt.datetime(2024, 2, 1)


def _rows(df):
    return sorted_rows(df.columns, [tuple(r) for r in df.collect()])


# ---------------------------------------------------------------- daily ad tables


def _campaigns(spark):
    text = "Age 18-30, Gaming, UK"
    fields = [f.split()[0] for f in RAW_SCHEMAS["ad_campaigns"].split(", ")]
    rows = []
    for number, (name, advertiser) in enumerate([("one", "A"), ("two", "A"), ("three", "B")], 1):
        known = {"targeting": text, "campaign_id": number, "campaign_name": name, "advertiser_name": advertiser, "line_no": number}
        rows.append(tuple(known.get(f) for f in fields))
    return spark.createDataFrame(rows, RAW_SCHEMAS["ad_campaigns"])


def _users(spark):
    fields = [f.split()[0] for f in RAW_SCHEMAS["ad_users"].split(", ")]
    rows = [tuple({"user_id": n, "line_no": n}.get(f) for f in fields) for n in range(1, 6)]
    return spark.createDataFrame(rows, RAW_SCHEMAS["ad_users"])


def _impressions(count, seed):
    """Lines whose event ids repeat on other dates, some without time, user, cost or known campaign."""
    pick = random.Random(seed)
    lines = []
    for line in range(1, count + 1):
        ts = pick.choice([None] + [DAY + dt.timedelta(days=d, hours=3) for d in range(6)] * 3)
        click = ts and pick.choice([None, ts + dt.timedelta(days=1)])
        cost = pick.choice([None, D("0.125000"), D("1.005000"), D("2.500000")])
        place = pick.choice(["UK", "USA", None])
        name = pick.choice(["one", "two", "three", "unknown"])
        user = pick.choice([None, 1, 2, 3, 4, 5, 99])
        lines.append((f"e{pick.randrange(count // 3)}", name, user, "Mobile", place, ts, D("1"), cost, click is not None, click, D("0"), line))
    return lines


@pytest.fixture
def stream(spark):
    tables = ad_ingest.AdStore(spark, job_dir(spark, "stream-tables"))
    tables.load_campaigns(_campaigns(spark))
    tables.load_users(_users(spark))
    return RollupStream(spark, tables, job_dir(spark, "stream"))


def _expected(spark, lines):
    events = spark.createDataFrame(lines, RAW_SCHEMAS["ad_events"])
    ads = ad_ingest.load_ads(ad_ingest.RawAds(_campaigns(spark), _users(spark), events))
    return {
        "daily_advertiser_spend": _rows(ad_rollups.daily_advertiser_spend(ads)),
        "daily_region_spend": _rows(ad_rollups.daily_region_spend(ads)),
        "daily_user_clicks": _rows(ad_rollups.daily_user_clicks(ads)),
    }


def _streamed(stream):
    columns = {
        "daily_advertiser_spend": ["date", "advertiser_name", "cost"],
        "daily_region_spend": ["date", "region", "advertiser_name", "cost"],
        "daily_user_clicks": ["date", "user_id", "clicks"],
    }
    return {table: _rows(stream.read(table).select(*names)) for table, names in columns.items()}


def test_streamed_tables_survive_a_stop_and_equal_a_rebuild(spark, stream, monkeypatch):
    lines = _impressions(120, seed=5)
    shuffled = random.Random(1).sample(lines, len(lines))
    topic = job_dir(spark, "impressions")
    for start in range(0, len(lines), 40):
        # Each file repeats some lines of the one before.
        part = shuffled[max(0, start - 5) : start + 40]
        spark.createDataFrame(part, RAW_SCHEMAS["ad_events"]).coalesce(1).write.mode("append").parquet(topic)

    add_up = RollupStream._add_up

    def stop_in_second_batch(self, table, changes, dates, batch):
        if batch == "1" and table == "daily_region_spend":
            raise RuntimeError("stopped")
        add_up(self, table, changes, dates, batch)

    with monkeypatch.context() as patched:
        patched.setattr(RollupStream, "_add_up", stop_in_second_batch)
        with pytest.raises(StreamingQueryException):
            stream.run(topic, max_files_per_trigger=1)
    stream.run(topic, max_files_per_trigger=1)

    assert _streamed(stream) == _expected(spark, lines)
    events = spark.createDataFrame(lines, RAW_SCHEMAS["ad_events"])
    _, bad = ad_ingest.load_events(events, _campaigns(spark), _users(spark))
    assert _rows(stream.rejects()) == _rows(bad.distinct())


def test_a_batch_leaves_other_dates_alone_and_an_earlier_line_moves_an_event(spark, stream):
    def line(event, day, number):
        ts = DAY + dt.timedelta(days=day)
        return (event, "one", 1, "Mobile", "UK", ts, D("1"), D("2"), True, ts, D("0"), number)

    def files():
        return {row["date"]: row["file"] for row in stream.read("daily_advertiser_spend").select("date", F.input_file_name().alias("file")).collect()}

    first = [line("a", 0, 5), line("b", 1, 6)]
    stream.take_in(spark.createDataFrame(first, RAW_SCHEMAS["ad_events"]), 0)
    before = files()
    # An earlier line of event a falls on another date: its old date has no event left.
    moved = line("a", 2, 3)
    stream.take_in(spark.createDataFrame([moved], RAW_SCHEMAS["ad_events"]), 1)
    stream.take_in(spark.createDataFrame([moved], RAW_SCHEMAS["ad_events"]), 1)
    after = files()
    days = [(DAY + dt.timedelta(days=d)).date() for d in range(3)]
    assert set(before) == {days[0], days[1]} and set(after) == {days[1], days[2]}
    assert after[days[1]] == before[days[1]]
    assert _rows(stream.rejects()) == [(5, "duplicate_key")]


# ---------------------------------------------------------------- merged archive


def _records(spark, messages, offset=0):
    rows = []
    for place, (time, text) in enumerate(messages, offset):
        created = time.strftime("%a %b %d %H:%M:%S.%f %Y")
        value = json.dumps({"author_id": "a", "created_at": created, "text": text})
        rows.append((0, place, time, value))
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def test_merges_take_late_messages_in_and_a_stopped_merge_shows_nothing_twice(spark, monkeypatch):
    root = job_dir(spark, "archive")
    topic = f"{root}/topic"
    noon = DAY + dt.timedelta(hours=12)
    first = [(noon, "b, \"quoted\"\nline "), (noon, ""), (noon + dt.timedelta(minutes=3), None), (noon + dt.timedelta(days=1), "next day")]
    _records(spark, first).write.parquet(topic)
    days = MergedDays(spark, archive.run_archive(spark, topic, root))

    def texts():
        return sorted((row["text"] is not None, row["text"] or "") for row in days.read().collect())

    everything = sorted((text is not None, text or "") for _, text in first)
    assert texts() == everything
    publish = VersionedTable._publish

    def stop_at_days(self, version):
        if self.path.endswith("/days"):
            raise KeyboardInterrupt
        publish(self, version)

    with monkeypatch.context() as patched:
        patched.setattr(VersionedTable, "_publish", stop_at_days)
        with pytest.raises(KeyboardInterrupt):
            days.merge()
    assert texts() == everything and days.merged_files().count() == 0
    days.merge()
    committed = archive.read_archive(spark, days.paths).inputFiles()
    assert texts() == everything and days.merged_files().count() == len(committed)

    def files():
        return {row["day"]: row["file"] for row in days.read().select("day", F.input_file_name().alias("file")).collect()}

    before = files()
    days.merge()
    assert files() == before
    late = [(noon - dt.timedelta(hours=1), "late"), (noon, "")]
    _records(spark, late, offset=10).write.mode("append").parquet(topic)
    archive.run_archive(spark, topic, root)
    assert len(texts()) == 6
    days.merge()
    merged = days.read().where(F.col("day") == DAY.date()).orderBy("place").collect()
    assert [(row["place"], row["text"]) for row in merged] == [
        (1, "late"), (2, ""), (3, ""), (4, "b, \"quoted\"\nline "), (5, None),
    ]
    next_day = (DAY + dt.timedelta(days=1)).date()
    assert files()[next_day] == before[next_day]


# ---------------------------------------------------------------- reach


def test_reach_counts_each_user_once_per_window(spark):
    pick = random.Random(3)
    rows = []
    for _ in range(300):
        ts = DAY + dt.timedelta(days=pick.choice([0, 1, 2, 5, 9, 10, 11, 30]), hours=pick.randrange(24))
        rows.append((pick.choice([1, 2, None]), pick.choice([None, *range(40)]), ts, pick.choice([None, None, ts])))
    events = spark.createDataFrame(rows, "campaign_id bigint, user_id bigint, ts timestamp_ntz, click_ts timestamp_ntz")
    want = []
    for campaign in (1, 2):
        for day in range(0, 60):
            as_of = (DAY + dt.timedelta(days=day)).date()
            window = [r for r in rows if r[0] == campaign and r[1] is not None and 1 <= (as_of - r[2].date()).days <= 4]
            if window:
                clickers = {r[1] for r in window if r[3]}
                want.append((campaign, as_of, len(window), len({r[1] for r in window}), len(clickers)))
    got = ad_reach.trailing_campaign_reach(events, days=4)
    assert _rows(got) == sorted_rows(got.columns, want)
    assert ad_reach.trailing_campaign_reach(events.where("false")).count() == 0
