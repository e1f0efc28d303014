"""Column functions: exact rounding, text parsing and code lists."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from tidemark.functions import codes, numeric, text


def _one(spark, value, ddl, fn):
    df = spark.createDataFrame([(value,)], f"x {ddl}")
    return df.select(fn(F.col("x")).alias("y")).first().y


@pytest.mark.parametrize(
    "num, den, want",
    [(1, 8, "0.13"), (1, 3, "0.33"), (2, 3, "0.67"), (-1, 8, "-0.13"), (5, -8, "-0.63"), (0, 5, "0.00"), (1, 0, None)],
)
def test_ratio_half_up(spark, num, den, want):
    df = spark.createDataFrame([(num, den)], "n long, d long")
    got = df.select(numeric.ratio_half_up("n", "d", 2).alias("r")).first().r
    assert got == (decimal.Decimal(want) if want is not None else None)


def test_percent_half_up_rounds_once(spark):
    df = spark.createDataFrame([(1, 8), (1, 200), (3, 7)], "p long, w long")
    got = [r.p for r in df.select(numeric.percent_half_up("p", "w").alias("p")).collect()]
    assert got == [12.5, 0.5, 42.86]


@pytest.mark.parametrize(
    "raw, want",
    [("4", 4), (" 4", 4), ("4.0", 4), ("5 ", 5), ("6", 6), ("0", 0), ("n/a", None), ("", None), (None, None), ("4.", None)],
)
def test_parse_rating(spark, raw, want):
    assert _one(spark, raw, "string", text.parse_rating) == want


@pytest.mark.parametrize(
    "raw, want",
    [
        ("2014-01-02", dt.date(2014, 1, 2)),
        (" 2014-01-02 ", dt.date(2014, 1, 2)),
        ("2015-02-30", None),
        ("2014/13/01", None),
        ("31-12-2013", None),
        ("unknown", None),
        ("", None),
        (None, None),
    ],
)
def test_parse_iso_date(spark, raw, want):
    assert _one(spark, raw, "string", text.parse_iso_date) == want


@pytest.mark.parametrize(
    "raw, want",
    [
        ("Mon Jan 01 00:00:07.070000 2024", dt.datetime(2024, 1, 1, 0, 0, 7, 70000)),
        ("Sun Dec 31 23:59:59.999999 2023", dt.datetime(2023, 12, 31, 23, 59, 59, 999999)),
        ("2024-01-03T10:00:00Z", None),
        ("Mon Feb 30 00:00:00.000000 2024", None),
        ("Mon Jan 01 00:00:07 2024", None),
        (None, None),
    ],
)
def test_parse_message_time(spark, raw, want):
    assert _one(spark, raw, "string", text.parse_message_time) == want


def test_message_time_round_trip_and_minute_label(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 3, 10, 5, 59, 123456),)], "ts timestamp_ntz")
    row = df.select(
        text.format_message_time("ts").alias("s"),
        text.parse_message_time(text.format_message_time("ts")).alias("back"),
        text.minute_label("ts").alias("m"),
    ).first()
    assert row.s == "Wed Jan 03 10:05:59.123456 2024"
    assert row.back == dt.datetime(2024, 1, 3, 10, 5, 59, 123456)
    assert row.m == "03_01_2024_10_05"


@pytest.mark.parametrize(
    "raw, want",
    [
        ("Age 18-25, Fashion, UK", (True, 18, 25, codes.INTEREST_CODES["Fashion"], 1)),
        ("Age 18-25,Gaming,USA", (True, 18, 25, codes.INTEREST_CODES["Gaming"], 2)),
        ("Age 8-125, Travel, India", (True, 8, 125, codes.INTEREST_CODES["Travel"], 5)),
        ("Age 18-25, Cooking, France", (True, 18, 25, None, None)),
        ("  Age 30-40 ,  Health ,  Germany ", (True, 30, 40, codes.INTEREST_CODES["Health"], 3)),
        ("Age 18-25, Fashion", (False, 18, 25, codes.INTEREST_CODES["Fashion"], None)),
        (None, (False, None, None, None, None)),
    ],
)
def test_parse_targeting(spark, raw, want):
    df = spark.createDataFrame([(raw,)], "t string")
    parts = text.parse_targeting("t")
    row = df.select(*[parts[k].alias(k) for k in ["valid", "min_age", "max_age", "interest_id", "location_id"]]).first()
    assert row.valid == want[0]
    if want[0]:
        assert tuple(row)[1:] == want[1:]


def test_codes_are_exact_and_case_sensitive(spark):
    df = spark.createDataFrame([("Mobile",), ("mobile",), ("Smart TV",), (None,)], "d string")
    got = [r.c for r in df.select(codes.encode("device", "d").alias("c")).collect()]
    assert got == [1, None, None, None]
    back = spark.createDataFrame([(1,), (9,)], "c int").select(codes.decode("device", "c").alias("n")).collect()
    assert [r.n for r in back] == ["Mobile", None]


def test_dimension_table_lists_every_code(spark):
    rows = codes.dimension_table(spark).collect()
    assert len(rows) == sum(len(v) for v in codes.DIMENSIONS.values())
    assert {(r.dimension, r.name): r.id for r in rows}[("location", "India")] == 5
