"""The class-based language model: counts by brute force, probabilities that add up, held-out texts. Texts are made up."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import class_model

SCHEMA = "doc_id long, text string"


def tokens(text):
    lowered = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), None]


def is_held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 10 == 0


@pytest.fixture(scope="module")
def languages():
    """Texts in one of two made-up languages, so that a word tells which words follow."""
    rng = random.Random(2)
    vocabularies = [[f"{start}{i}" for i in range(150)] for start in ("ka", "Ömu")]
    texts = [" ".join(rng.choice(rng.choice([v, v[:5]])) for _ in range(rng.randint(1, 60))) for v in vocabularies * 150]
    return [*texts, None, "", " \n", "KA1 ka1\tunheard " * 3, "x" * 5000]


@pytest.mark.parametrize("frequent", [20, class_model.FREQUENT])
def test_counts_and_scores(spark, monkeypatch, languages, frequent):
    monkeypatch.setattr(class_model, "FREQUENT", frequent)
    docs = spark.createDataFrame([*enumerate(languages), (None, "ka1"), (3, languages[3])], SCHEMA).repartition(3)
    clashing = {name: F.lit("x") for name in ("row", "word", "n", "score", "numbers")}
    rows = class_model.score_texts(docs.withColumns(clashing)).collect()
    texts = [*enumerate(languages), (None, "ka1"), (3, languages[3])]
    count = Counter(token for i, text in texts if not is_held_out(i) for token in tokens(text))
    total = sum(count.values())

    def base(found):
        return sum(math.log10((count[token] + 0.1) / (total + 0.1 * (len(count) + 1))) for token in found)

    expected = [
        (i, is_held_out(i), len(found := tokens(text)), sum(count[t] > 0 for t in found), total, round(base(found), 6))
        for i, text in texts
    ]
    assert sorted((*row[:5], round(row[5], 6)) for row in rows if row[0] is not None) == sorted(
        row for row in expected if row[0] is not None
    )
    assert len(rows) == len(texts)
    unseen = [row for row in rows if row["held_out"]]
    assert sum(row["score"] for row in unseen) > 0.9 * sum(row["base_score"] for row in unseen)


def test_probabilities_add_up_to_one():
    rng = np.random.default_rng(1)
    classes = np.concatenate([[-1, 0], rng.integers(1, class_model.CLASSES, 400)]).astype(np.int16)
    counts = np.concatenate([[50], rng.integers(1, 30, 400)])
    follows = np.zeros((class_model.CLASSES, class_model.CLASSES))
    for word, n in enumerate(counts, 1):
        np.add.at(follows[classes[word]], rng.integers(0, class_model.CLASSES, n), 1)
    types = np.bincount(classes[1:], minlength=class_model.CLASSES)
    model = class_model.Model.fit(classes, counts, follows, types, 0.6)
    share = (counts - 0.6) / model.size[classes[1:]]
    for before in (0, 7):
        assert (10 ** model.after[before][classes[1:]] * share).sum() + 10 ** model.unknown[before] == pytest.approx(1)


def test_no_documents_and_no_training(spark):
    assert class_model.score_texts(spark.createDataFrame([], SCHEMA)).collect() == []
    unseen = next(i for i in range(100) if is_held_out(i))
    (row,) = class_model.score_texts(spark.createDataFrame([(unseen, "one two")], SCHEMA)).collect()
    assert tuple(row) == (unseen, True, 3, 0, 0, 0.0, 0.0)
