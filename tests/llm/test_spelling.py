"""Spelling variants against a comparison of all pairs of words. The words are made up from few letters."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from tidemark.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[start:] == b[start + 1 :] or (len(a) == len(b) and a[start + 1 :] == b[start + 1 :]))


def variants(texts):
    runs = (re.sub("[A-Z]", lambda c: c[0].lower(), run) for t in texts for run in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {word: count for word, count in Counter(runs).items() if len(word) >= 7 and count >= 2}
    near = {word: [other for other in n if one_edit(word, other)] for word in n}
    form = {}
    for word in n:
        best = min(near[word], key=lambda other: (-n[other], other), default=None)
        form[word] = best if best and n[best] >= 10 * n[word] else None
    rows = []
    for word in n:
        root = word
        while form[root]:
            root = form[root]
        rows.append((word, form[word], root, n[word], len(near[word]), n.get(form[word])))
    return sorted(rows)


def found(spark, texts):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    return sorted(map(tuple, spelling.spelling_variants(docs.selectExpr("*", "1 as n", "'x' as word", "2 as key")).collect()))


def test_variants_by_brute_force(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abéÖ", k=rng.randint(6, 10))) for _ in range(300)]
    words += [word[:3] + word[4:] for word in words[:60]] + ["Abababa" * 400, "abababa" * 400 + "b", "a" * 30]
    texts = [" ".join(word for word in words for _ in range(rng.choice([0, 1, 1, 2]))) for _ in range(6)]
    texts += ["-".join(words[:12] * 40), "abababab " * 300, "abababaab, " * 2, "ababaaab\n" * 25, None, "", "short"]
    assert found(spark, texts) == variants(texts)


def test_forms_lead_to_a_root(spark):
    # Three made-up spellings, each ten times as common as the one before.
    texts = ["planetaryyy " * 2, "planetaryy " * 20 + "planetary " * 200]
    rows = {row[0]: row[1:3] for row in found(spark, texts)}
    assert rows["planetaryyy"] == ("planetaryy", "planetary")
    assert rows["planetary"] == (None, "planetary")


def test_scan_finds_every_pair_in_a_long_list():
    rng = random.Random(8)
    words = sorted({"".join(rng.choices("abc", k=rng.randint(4, 8))).encode() for _ in range(400)})
    a, b = spelling.one_edit_apart(np.zeros(len(words), np.int64), words)
    pairs = sorted(zip(a.tolist(), b.tolist()))
    assert pairs == [(i, j) for i in range(len(words)) for j in range(i + 1, len(words)) if one_edit(words[i], words[j])]


def test_no_documents(spark):
    assert found(spark, []) == []
