"""Line, key and ranking operators on small hand-built rows, odd ones included."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tidemark.operators.lines import distinct_lines, first_per_key, keep_first
from tidemark.operators.ranking import check_n, number_rows, top_n, top_n_per_key


def test_distinct_lines_collapses_copies(spark):
    df = spark.createDataFrame(
        [(1, "a"), (1, "a"), (2, "b"), (3, None), (3, None)], "line_no long, v string"
    )
    assert sorted(r.line_no for r in distinct_lines(df).collect()) == [1, 2, 3]


def test_first_per_key_splits_winners_and_later_lines(spark):
    rows = [
        (1, 10, "first"),
        (1, 10, "first"),  # a whole-line copy of the winner: neither a winner twice nor a loser
        (4, 10, "later"),
        (4, 10, "later"),  # a copy of a later line: one loser
        (2, 20, "only"),
        (3, None, "null key"),
        (5, None, "null key again"),
    ]
    df = spark.createDataFrame(rows, "line_no long, k long, v string")
    winners, losers = first_per_key(df, ["k"])
    assert sorted((r.k, r.line_no) for r in winners.collect() if r.k is not None) == [(10, 1), (20, 2)]
    assert [r.line_no for r in winners.collect() if r.k is None] == [3]
    assert sorted(r.line_no for r in losers.collect()) == [4, 5]


def test_keep_first_orders_within_key(spark):
    df = spark.createDataFrame([("a", 3), ("a", 1), ("b", 2), ("a", None)], "k string, x int")
    got = {r.k: r.x for r in keep_first(df, ["k"], [F.col("x").asc_nulls_last()]).collect()}
    assert got == {"a": 1, "b": 2}


@pytest.mark.parametrize("bad", [0, -1, True, 2.5, None])
def test_check_n_rejects_non_positive(bad):
    with pytest.raises(ValueError):
        check_n(bad)


def test_top_n_breaks_ties_by_key(spark):
    df = spark.createDataFrame([(1, 5), (2, 7), (3, 5), (4, 7), (5, 1)], "id int, v int")
    got = [r.id for r in top_n(df, 3, [F.desc("v"), F.asc("id")]).collect()]
    assert got == [2, 4, 1]


def test_top_n_per_key_keeps_n_per_group(spark):
    rows = [("x", i, i % 3) for i in range(10)] + [("y", 1, 0), (None, 2, 0)]
    df = spark.createDataFrame(rows, "g string, id int, v int")
    got = top_n_per_key(df, ["g"], 2, [F.desc("v"), F.asc("id")]).collect()
    by_group = {}
    for r in got:
        by_group.setdefault(r.g, []).append(r.id)
    assert sorted(by_group["x"]) == [2, 5]
    assert by_group["y"] == [1] and by_group[None] == [2]


def test_number_rows_matches_a_sorted_enumeration(spark):
    rng = random.Random(7)
    keys = rng.sample(range(1_000_000), 3000)
    df = spark.createDataFrame([(k, f"r{k}") for k in keys], "k long, v string").repartition(5)
    got = {r.k: r.n for r in number_rows(df, ["k"], "n").collect()}
    want = {k: i + 1 for i, k in enumerate(sorted(keys))}
    assert got == want
