"""The corpus pipeline from end to end over a small made-up corpus."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline


def text(rng, words):
    """Made-up prose: sentences of words from few syllables."""
    made = ["".join(rng.choices(["ka", "lo", "mi", "ru", "té"], k=rng.randint(1, 4))) for _ in range(words)]
    return ". ".join(" ".join(made[i : i + 9]) for i in range(0, words, 9)) + "."


def test_documents_pass_all_stages(spark, tmp_path):
    rng = random.Random(9)
    clean = [text(rng, 120) for _ in range(12)]
    item, shared = text(rng, 25), text(rng, 60)
    docs = [*enumerate(clean), (20, clean[3]), (21, clean[3].upper().lower()), (22, None), (23, ""), (24, "too short")]
    docs += [(25, f"{text(rng, 60)}\n{item}\n{text(rng, 60)}"), (26, f"{text(rng, 90)}\n{shared}"), (27, f"{text(rng, 90)}\n{shared}")]
    docs += [docs[5], (None, clean[7]), (None, text(rng, 100))]
    rows = [(i, t, "xx", None, len(t or "")) for i, t in docs]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path))
    ids = sorted((row.doc_id for row in found.collect()), key=str)
    # Of document 5, which comes twice, both rows stay; of the copies without an id only the new text does.
    assert ids == sorted([*range(12), 5, 26, 27, None], key=str)
    tokens = {row.doc_id: row.n_tokens for row in found.where(F.col("doc_id").isNotNull()).collect()}
    assert tokens[27] < tokens[26]


def test_an_empty_corpus_gives_no_rows(spark, tmp_path):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([], schema).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
