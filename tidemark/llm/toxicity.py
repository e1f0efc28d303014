"""Toxicity scores from averaged subword vectors under a linear softmax.

A text is the average of the vectors of its words' character n-grams, so that
misspelt and unseen words share the vectors of words the training rows hold.
Vectors and the softmax are trained together in numpy on a bounded sample of
labelled rows. For scoring, each n-gram's vector and the softmax shrink to one
number, so that tasks are sent one number per bucket.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import map_texts

#: Lengths of the n-grams, in bytes of the marked word "<word>".
GRAMS = (3, 4, 5, 6)
BUCKET_BITS = 17
DIMENSIONS = 8
#: Labelled rows of each class that training takes at most, chosen by a hash of their id.
SAMPLE_PER_CLASS = 2500
EPOCHS = 12
BATCH = 50
RATE = 0.5
#: Words whose weight a Python worker remembers.
CACHED = 700_000
_WORD = re.compile(r"\w+")


def subwords(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of each word as hash buckets: (number of the word, bucket), by word within each length."""
    marked = [f"<{word}>".encode("utf-8", "surrogatepass") for word in words]
    sizes = np.fromiter(map(len, marked), np.int64, len(marked))
    data = np.frombuffer(b"".join(marked), np.uint8).astype(np.uint64)
    owner = np.repeat(np.arange(len(words)), sizes)
    owners, buckets = [], []
    for length in GRAMS:
        if len(data) < length:
            continue
        count = len(data) - length + 1
        mixed = np.full(count, length, np.uint64)
        for i in range(length):
            mixed = (mixed ^ data[i : i + count]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        inside = owner[:count] == owner[length - 1 :]
        owners.append(owner[:count][inside])
        buckets.append((mixed[inside] >> np.uint64(64 - BUCKET_BITS)).astype(np.int32))
    if not owners:
        return np.zeros(0, np.int64), np.zeros(0, np.int32)
    return np.concatenate(owners), np.concatenate(buckets)


def features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of a text's n-grams and the share of all its n-grams that each holds."""
    words = _WORD.findall(text.lower())
    if not words:
        return np.zeros(0, np.int32), np.zeros(0, np.float32)
    unique, times = np.unique(np.array(words, object), return_counts=True)
    owner, bucket = subwords(unique.tolist())
    buckets, back = np.unique(bucket, return_inverse=True)
    shares = np.bincount(back, times[owner])
    return buckets, (shares / shares.sum()).astype(np.float32)


@dataclass(frozen=True)
class Model:
    """One weight per bucket; a text's log odds are the bias and the mean weight of its n-grams."""

    weights: np.ndarray
    bias: float


def train(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> Model:
    """Train subword vectors and a two-class softmax on rows of (buckets, shares).

    Steps shrink by the sum of squared gradients. With one class only, or no
    rows, every text gets that class's odds as seen, kept off 0 and 1.
    """
    if len(set(labels.tolist())) < 2:
        share = (labels.sum() + 0.5) / (len(labels) + 1) if len(labels) else 0.01
        return Model(np.zeros(1 << BUCKET_BITS, np.float32), float(np.log(share / (1 - share))))
    rng = np.random.default_rng(0)
    vectors = rng.uniform(-1, 1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    softmax = rng.uniform(-1, 1, (DIMENSIONS, 2)).astype(np.float32) / DIMENSIONS
    bias = np.zeros(2, np.float32)
    seen = [np.full(x.shape, 1e-8, np.float32) for x in (vectors, softmax, bias)]
    filled = np.array([i for i, (buckets, _) in enumerate(rows) if len(buckets)])
    for _ in range(EPOCHS):
        rng.shuffle(filled)
        for start in range(0, len(filled), BATCH):
            some = filled[start : start + BATCH]
            bucket = np.concatenate([rows[i][0] for i in some])
            share = np.concatenate([rows[i][1] for i in some])[:, None]
            sizes = np.array([len(rows[i][0]) for i in some])
            means = np.add.reduceat(vectors[bucket] * share, np.cumsum(sizes) - sizes)
            odds = np.exp((z := means @ softmax + bias) - z.max(1, keepdims=True))
            error = odds / odds.sum(1, keepdims=True)
            error[np.arange(len(some)), labels[some]] -= 1
            touched, back = np.unique(bucket, return_inverse=True)
            pull = np.repeat(error @ softmax.T, sizes, axis=0) * share
            step = np.stack([np.bincount(back, pull[:, k]) for k in range(DIMENSIONS)], 1).astype(np.float32)
            seen[0][touched] += step**2
            vectors[touched] -= RATE * step / np.sqrt(seen[0][touched])
            for value, grade, past in ((softmax, means.T @ error, seen[1]), (bias, error.sum(0), seen[2])):
                past += grade**2
                value -= 0.1 * RATE * grade / np.sqrt(past)
    return Model(vectors @ (softmax[:, 1] - softmax[:, 0]), float(bias[1] - bias[0]))


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by checksum of their id, that training never sees."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def usable_labels(labels: DataFrame) -> DataFrame:
    """(doc_id, label) of the labelled documents that are not held out."""
    usable = F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))
    return labels.where(usable).select("doc_id", F.col("toxic").cast("int").alias("label")).distinct()


def training_rows(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(label, buckets, shares) of a bounded sample of labelled texts that are not held out."""
    sample = None
    for label in (0, 1):
        some = (
            usable_labels(labels)
            .where(F.col("label") == label)
            .orderBy(F.xxhash64("doc_id"), "doc_id")
            .limit(SAMPLE_PER_CLASS)
        )
        sample = some if sample is None else sample.unionByName(some)
    # At most two rows per sampled id and class, so this side has a fixed bound.
    picked = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [features(text) for text in batch.column("text").to_pylist()]
        return pa.record_batch(
            [
                batch.column("doc_id"),
                pa.array([b for b, _ in found], pa.list_(pa.int32())),
                pa.array([s for _, s in found], pa.list_(pa.float32())),
            ],
            ["label", "buckets", "shares"],
        )

    return map_texts(picked, work, "label bigint, buckets array<int>, shares array<float>", id_column="label")


def train_model(docs: DataFrame, labels: DataFrame) -> Model:
    """Train on the labelled documents that are not held out; the sample's n-grams come to the driver.

    The sample holds about as many rows of either class. The bias is then set
    back to the odds of toxic rows among all usable labels.
    """
    table = training_rows(docs, labels).toArrow()
    rows = [
        (np.array(b.values, np.int32), np.array(s.values, np.float32))
        for b, s in zip(table.column("buckets"), table.column("shares"))
    ]
    found = table.column("label").to_numpy().astype(np.int64)
    model = train(rows, found)
    counts = {row["label"]: row["count"] for row in usable_labels(labels).groupBy("label").count().collect()}
    if len(set(found.tolist())) < 2:
        return model
    shift = np.log(counts[1] / counts[0]) - np.log((found == 1).sum() / (found == 0).sum())
    return Model(model.weights, model.bias + float(shift))


class Scorer:
    """Scores texts, remembering the words it has seen."""

    def __init__(self, model: Model):
        self.model = model
        self.seen: dict[str, tuple[float, int]] = {}

    def score(self, texts: list[str]) -> list[float]:
        """The probability that each text is toxic."""
        found = [_WORD.findall(text.lower()) for text in texts]
        if len(self.seen) > CACHED:
            self.seen.clear()
        new = list(set().union(*found).difference(self.seen))
        if new:
            owner, bucket = subwords(new)
            sums = np.bincount(owner, self.model.weights[bucket], len(new))
            self.seen.update(zip(new, zip(sums.tolist(), np.bincount(owner, minlength=len(new)).tolist())))
        scores = []
        for words in found:
            total, count = map(sum, zip(*map(self.seen.__getitem__, words))) if words else (0.0, 0)
            odds = self.model.bias + (total / count if count else 0.0)
            scores.append(float(1 / (1 + np.exp(-np.clip(odds, -500, 500)))))
        return scores


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """Score every whole text: (doc_id, held_out, score, predicted), one row per input row.

    Only the text enters a score. Null and empty texts, and texts without a
    letter or digit, get the score of the bias alone. Repeated rows are scored
    alike.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    ready: list[Scorer] = []

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        if not ready:
            ready.append(Scorer(sent.value))
        scores = ready[0].score(batch.column("text").to_pylist())
        return pa.record_batch([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return map_texts(docs, work, "doc_id bigint, score double").select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
