"""The conversation trie against a dictionary of all openings. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from tidemark.llm import conversation_trie

TURNS = "conv_id long, turn int, role string, text string"


def by_openings(conversations):
    """The nodes of {conv_id: [(role, text), ...]}, worked out from every opening of every conversation."""
    members, children = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for opening in members:
        if opening:
            children[opening[:-1]].append(opening)
    below, rows = {}, []
    for opening in sorted(members, key=len, reverse=True):
        found, under = members[opening], children[opening]
        words = len(re.findall(r"[^\x20\x09-\x0D]+", opening[-1][1])) if opening else 0
        leaves = sum(below[child][0] for child in under) or 1
        saved = sum(below[child][1] for child in under) + (len(found) - 1) * words
        below[opening] = leaves, saved
        ends = ",".join(str(c) for c in sorted(found) if len(conversations[c]) == len(opening))
        parent = min(members[opening[:-1]]) if opening else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.append((min(found), len(opening), parent, len(found), len(under), leaves, saved, digest))
    return sorted(rows, key=str)


def trie(spark, conversations):
    turns = [(c, i, role, text) for c, said in conversations.items() for i, (role, text) in enumerate(said)]
    random.Random(1).shuffle(turns)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = conversation_trie.prefix_trie(spark.createDataFrame(turns, TURNS), ids)
    return sorted(map(tuple, found.collect()), key=str)


@pytest.mark.parametrize("in_range", [7, 50_000])
def test_nodes_by_brute_force(spark, monkeypatch, in_range):
    monkeypatch.setattr(conversation_trie, "RANGE_SEQUENCES", in_range)
    monkeypatch.setattr(conversation_trie, "MEMBER_CHARACTERS", 20)
    rng = random.Random(4)
    texts = ["hello", "hello there", "", "a\n b  c"]
    conversations = {
        c: [(rng.choice("ua"), rng.choice(texts)) for _ in range(rng.choice([0, 1, 2, 3, 4, 30]))] for c in range(9, 130)
    }
    for c in range(50, 90):  # a third of all are copies
        conversations[c] = [("u", "the same question"), ("a", "the same answer")]
    assert trie(spark, conversations) == by_openings(conversations)


def test_nulls_ties_and_extra_columns(spark):
    rows = [(1, None, "u", "first"), (1, 0, None, None), (2, 5, "", ""), (2, 5, "", ""), (None, 1, "u", "lost")]
    turns = spark.createDataFrame(rows, TURNS).selectExpr("*", "'x' as key", "'y' as part", "'z' as words")
    found = conversation_trie.prefix_trie(turns).collect()
    assert sorted(map(tuple, found), key=str) == by_openings({1: [("u", "first"), ("", "")], 2: [("", "")] * 2})


def test_no_conversations(spark):
    assert conversation_trie.prefix_trie(spark.createDataFrame([], TURNS)).collect() == []
