"""The corpus operators as queries: functions of (spark, data_dir) over whole tables.

``data_dir`` holds ``documents`` (doc_id, text, ...), ``labels`` (doc_id,
toxic, ...), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, ...)
as Parquet tables. The tokenizers' vocabulary files lie in ``$TOKENIZER_DIR``
on every machine. Results too large to read at once are given as digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    bpe,
    class_model,
    decontaminate,
    quality,
    simhash,
    suffix_dedup,
    token_counts,
    token_files,
    toxicity,
    url_rules,
)
from tidemark.session import job_dir
from tidemark.sources.raw import table_path

#: Tokens that fit the training context.
TOKEN_LIMIT = 2048
SITE_RULES = (
    url_rules.site_rule("block", "net/"),
    url_rules.site_rule("allow", "example.net/en/"),
    url_rules.site_rule("block", "example.com/de/"),
    url_rules.site_rule("allow", "org/fr/"),
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with a few edits at most."""
    return decontaminate.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def token_digests(docs: DataFrame) -> DataFrame:
    """Per document: the number of tokens and checksums of the ids and of the text they decode to."""
    return bpe.round_trip(docs).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
        "token_ids",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with the word-level vocabulary and decode it again."""
    return token_digests(_table(spark, data_dir, "documents")).drop("token_ids")


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids to ORC files, then read them back: places, sizes and checksums."""
    path = job_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, data_dir, "documents"), path)
    return token_files.add_checksums(token_files.read_token_files(spark, path)).withColumn(
        "n_tokens", F.col("n_tokens").cast("bigint")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its url."""
    return url_rules.judge_urls(_table(spark, data_dir, "pages"), [*SITE_RULES, *url_rules.SPAM_RULES])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure every document and decide whether it is prose worth keeping."""
    return quality.judge_quality(_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labelled documents that are not held out, then score every document."""
    docs = _table(spark, data_dir, "documents")
    return toxicity.score_toxicity(docs, toxicity.train_model(docs, _table(spark, data_dir, "labels")))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the training context."""
    docs = _table(spark, data_dir, "documents")
    return token_counts.count_tokens(docs).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near copies it belongs to."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the long strings that the corpus holds before."""
    return suffix_dedup.remove_repeats(_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn a class-based language model and give every document's log probability, also by word counts alone."""
    return class_model.score_texts(_table(spark, data_dir, "documents"))
