"""A class-based bigram language model, learned from a whole corpus, and the log probabilities of texts.

Every word belongs to one class. A word's probability is that of its class
after the class of the last frequent word, times the word's share of its class.
Frequent words are put into classes by exchange: starting from the most common
words, each in a class of its own, every word moves to the class whose
neighbours its own neighbours fit best, and this is repeated. Every other word
then joins the class that fits the places where it occurs.

Words are handled as 64-bit hashes. Counts are kept for all words of the
corpus; what tasks are sent and the Spark driver sees are the frequent words
and figures per class, whose number doesn't grow.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import flat_bytes, text_slices, whole_groups
from tidemark.llm.rolling import StretchHashes
from tidemark.session import stored

#: Words that take part in the exchange and are known to every task; a number fits two bytes.
FREQUENT = (1 << 16) - 1
CLASSES = 64
ROUNDS = 4
#: Tokens counted at once, and the blocks in which counts of frequent words are added up.
TOKENS = 1 << 21
BLOCKS = 64
#: Added to each count of two classes in a row when words choose a class.
EXCHANGE_PRIOR = 0.5
#: Weight of a class's overall share against its share after another class, in tokens.
TRANSITION_PRIOR = 20.0
#: What the base score adds to every count.
BASE_PRIOR = 0.1
#: The token that ends every text, with number 1 and class 0 of its own.
END = np.uint64(0)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training; without an id it isn't."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 10 == 0, F.lit(False))


def token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all texts' tokens in a row, and how many each text has.

    Words are runs without white space, with A-Z lower-cased; an end token
    follows each text.
    """
    data, borders = flat_bytes(texts)
    data = data + ((data >= 65) & (data <= 90)) * np.uint8(32)
    gap = (data == 32) | ((data >= 9) & (data <= 13))
    edge = np.zeros(len(data) + 1, bool)
    edge[borders] = True
    before, after = edge[:-1].copy(), edge[1:].copy()
    before[1:] |= gap[:-1]
    after[:-1] |= gap[1:]
    starts, ends = np.flatnonzero(before & ~gap), np.flatnonzero(after & ~gap) + 1
    words = StretchHashes(data).of(starts, ends) if len(starts) else np.zeros(0, np.uint64)
    until = np.searchsorted(starts, borders[1:])
    return np.insert(words, until, END), np.diff(until, prepend=0) + 1


def count_tokens(docs: DataFrame) -> DataFrame:
    """(word, n) of all tokens of the texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_slices(batches):
            words, counts = np.unique(token_hashes(piece.column("text"))[0], return_counts=True)
            yield pa.record_batch([pa.array(words.view(np.int64)), pa.array(counts.astype(np.int64))], ["word", "n"])

    found = docs.select("text").mapInArrow(run, "word bigint, n bigint")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Frequent:
    """The frequent words: number i + 1 stands for ``words[i]``, the end token first."""

    words: np.ndarray
    counts: np.ndarray

    def __post_init__(self):
        self.order = np.argsort(self.words)
        self.sorted = self.words[self.order]

    def numbers(self, tokens: np.ndarray) -> np.ndarray:
        """The number of each token, 0 for other words."""
        at = np.minimum(np.searchsorted(self.sorted, tokens), len(self.sorted) - 1)
        return np.where(self.sorted[at] == tokens, self.order[at] + 1, 0).astype(np.uint16)


def number_tokens(docs: DataFrame, frequent: Frequent) -> DataFrame:
    """(row, doc_id, held_out, numbers, others): each text as 16-bit numbers, with the hashes of its other words."""
    sent = docs.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_slices(batches):
            tokens, sizes = token_hashes(piece.column("text"))
            numbers = sent.value.numbers(tokens)
            rare = numbers == 0
            ends = np.cumsum(sizes)
            others = np.concatenate([[0], np.cumsum(rare)])[np.concatenate([[0], ends])]
            hashes = tokens[rare]
            columns = [
                *(piece.column(name) for name in ("row", "doc_id", "held_out")),
                pa.array([numbers[a:b].tobytes() for a, b in zip(ends - sizes, ends)], pa.binary()),
                pa.array([hashes[a:b].tobytes() for a, b in zip(others, others[1:])], pa.binary()),
            ]
            yield pa.record_batch(columns, ["row", "doc_id", "held_out", "numbers", "others"])

    return docs.mapInArrow(run, "row bigint, doc_id bigint, held_out boolean, numbers binary, others binary")


def _numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The texts' numbers in a row, about ``TOKENS`` at a time."""
    held: list[np.ndarray] = []
    for batch in batches:
        data, _ = flat_bytes(batch.column("numbers"))
        held.append(data.view(np.uint16))
        if sum(map(len, held)) >= TOKENS:
            yield np.concatenate(held)
            held = []
    if held:
        yield np.concatenate(held)


def last_known(classes: np.ndarray) -> np.ndarray:
    """The class before each token, leaving out those without one; a text starts after an end."""
    at = np.maximum.accumulate(np.where(classes >= 0, np.arange(len(classes)), -1))
    before = np.concatenate([[-1], at[:-1]])
    return np.where(before < 0, 0, classes[before])


def neighbour_counts(numbered: DataFrame, classes: np.ndarray) -> np.ndarray:
    """How often each class stands before and after each frequent word: an array (word, side, class).

    Tasks count and add up in blocks of words, so only the sums reach the
    driver. Common words are dealt out evenly over the blocks.
    """
    sent = numbered.sparkSession.sparkContext.broadcast(classes)
    size = -(-len(classes) // BLOCKS)
    cells = size * 2 * CLASSES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = sent.value
        total = np.zeros(BLOCKS * cells, np.int64)
        for numbers in _numbers(batches):
            found = classes[numbers]
            cell = numbers.astype(np.int64) * (2 * CLASSES)
            known = np.flatnonzero(numbers > 0)
            total += np.bincount((cell + last_known(found))[known], minlength=len(total))
            inner = np.flatnonzero(numbers > 1)  # nothing follows an end
            after = last_known(found[::-1])[::-1]
            total += np.bincount((cell + CLASSES + after)[inner], minlength=len(total))
        for block in range(BLOCKS):
            part = total.reshape(size, BLOCKS, -1)[:, block].ravel()
            if len(at := np.flatnonzero(part)):
                yield pa.record_batch(
                    [pa.array([block]), pa.array([at.astype(np.int32).tobytes()]), pa.array([part[at].tobytes()])],
                    ["block", "cells", "counts"],
                )

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                total = sums.setdefault(row["block"], np.zeros(cells))
                total[np.frombuffer(row["cells"], np.int32)] += np.frombuffer(row["counts"], np.int64)
        for block, total in sums.items():
            yield pa.record_batch([pa.array([block]), pa.array([total.astype(np.float32).tobytes()])], ["block", "counts"])

    parts = numbered.select("numbers").mapInArrow(count, "block bigint, cells binary, counts binary")
    result = np.zeros((size, BLOCKS, 2 * CLASSES), np.float32)
    for row in parts.repartition("block").mapInArrow(add, "block bigint, counts binary").collect():
        result[:, row["block"]] = np.frombuffer(row["counts"], np.float32).reshape(size, -1)
    return result.reshape(-1, 2, CLASSES)[: len(classes)]


def exchange(classes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Move every word to the class that its neighbours fit best, common words first.

    A word is taken out of its class while classes are compared, and a class's
    figures follow every few words that move.
    """
    classes = classes.copy()
    before, after = counts[:, 0].astype(np.float64), counts[:, 1].astype(np.float64)
    follows = np.zeros((CLASSES, CLASSES))  # [class, the class before it]
    np.add.at(follows, classes[classes >= 0], before[classes >= 0])
    for start in range(2, len(classes), 512):
        words = np.arange(start, min(start + 512, len(classes)))
        own = classes[words]
        prior = EXCHANGE_PRIOR
        log = np.log(follows + prior)
        size = follows.sum(1) + prior * CLASSES
        fit = before[words] @ log.T + after[words] @ log
        fit -= (before[words].sum(1) + after[words].sum(1))[:, None] * np.log(size)
        old = np.flatnonzero(own >= 0)
        if len(old):
            w, c = words[old], own[old]
            rest = np.maximum(follows[c] - before[w], 0) + prior
            ahead = np.maximum(follows[:, c].T - after[w], 0) + prior
            left = np.maximum(size[c] - before[w].sum(1), prior * CLASSES)
            same = (before[w] * np.log(rest)).sum(1) + (after[w] * np.log(ahead)).sum(1)
            fit[old, c] = same - (before[w].sum(1) + after[w].sum(1)) * np.log(left)
        fit[:, 0] = -np.inf
        best = fit.argmax(1)
        moved = np.flatnonzero(best != own)
        for side, sign in ((own, -1), (best, 1)):
            at = moved[side[moved] >= 0]
            np.add.at(follows, side[at], sign * before[words[at]])
            np.add.at(follows.T, side[at], sign * after[words[at]])
        np.maximum(follows, 0, out=follows)
        classes[words] = best
    return classes


def find_classes(numbered: DataFrame, frequent: Frequent) -> np.ndarray:
    """The class of each frequent word's number; -1 for number 0."""
    classes = np.full(len(frequent.words) + 1, -1, np.int16)
    seeds = min(CLASSES, len(frequent.words))
    classes[1 : seeds + 1] = np.arange(seeds)
    for _ in range(ROUNDS):
        classes = exchange(classes, neighbour_counts(numbered, classes))
    return classes


def other_words(numbered: DataFrame, classes: np.ndarray) -> DataFrame:
    """(row, word, before): each place of a word that isn't frequent, with the last frequent word's class."""
    sent = numbered.sparkSession.sparkContext.broadcast(classes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, borders = flat_bytes(batch.column("numbers"))
            numbers = data.view(np.uint16)
            places = np.flatnonzero(numbers == 0)
            owner = np.searchsorted(borders[1:] // 2, places, side="right")
            words, _ = flat_bytes(batch.column("others"))
            columns = [
                batch.column("row").take(pa.array(owner)),
                pa.array(words.view(np.int64)),
                pa.array(last_known(sent.value[numbers])[places].astype(np.int8)),
            ]
            yield pa.record_batch(columns, ["row", "word", "before"])

    return numbered.select("row", "numbers", "others").mapInArrow(run, "row bigint, word bigint, before tinyint")


def join_classes(places: DataFrame, follows: np.ndarray) -> DataFrame:
    """Put each word into the class that fits its places: (word, before, n, first, class, total).

    One row per word and class before it; ``first`` marks one row of each word
    and ``total`` counts all its places. ``follows`` has the frequent words'
    counts of [class, class before].
    """
    log = np.log((follows + EXCHANGE_PRIOR) / (follows.sum(1, keepdims=True) + EXCHANGE_PRIOR * CLASSES)).T
    log[:, 0] = -np.inf

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "word", None, 1 << 15):
            word, before, n = (table.column(name).to_numpy() for name in ("word", "before", "n"))
            first = np.concatenate([[True], word[1:] != word[:-1]])
            starts = np.flatnonzero(first)
            sizes = np.diff(starts, append=len(word))
            best = np.add.reduceat(log[before] * n[:, None], starts).argmax(1)
            columns = [
                *(table.column(name).combine_chunks() for name in ("word", "before", "n")),
                pa.array(first),
                pa.array(np.repeat(best, sizes).astype(np.int8)),
                pa.array(np.repeat(np.add.reduceat(n, starts), sizes)),
            ]
            yield pa.record_batch(columns, ["word", "before", "n", "first", "class", "total"])

    counted = places.groupBy("word", "before").agg(F.count(F.lit(1)).alias("n"))
    return (
        counted.repartition("word")
        .sortWithinPartitions("word")
        .mapInArrow(run, "word bigint, before tinyint, n bigint, first boolean, class tinyint, total bigint")
    )


@dataclass
class Model:
    """What tasks need to score texts; logarithms are to base 10.

    ``after[b, c]`` is class c's probability after class b, ``unknown[b]`` that
    of any word that training doesn't hold, and ``size[c]`` the tokens of class
    c. A seen word's count is lowered by ``discount`` in favour of unknown ones.
    """

    classes: np.ndarray
    counts: np.ndarray
    after: np.ndarray
    unknown: np.ndarray
    size: np.ndarray
    discount: float

    @classmethod
    def fit(cls, classes: np.ndarray, counts: np.ndarray, follows: np.ndarray, types: np.ndarray, discount: float) -> Model:
        """``follows`` counts [class, class before] and ``types`` the words per class, over all words."""
        size = follows.sum(1)
        if not size.sum():
            # Nothing was learned: every token is unknown for sure.
            return cls(classes, counts, np.zeros_like(follows), np.zeros(CLASSES), np.ones(CLASSES), 0.0)
        share = size / size.sum()
        after = (follows.T + TRANSITION_PRIOR * share) / (follows.sum(0)[:, None] + TRANSITION_PRIOR)
        unseen = discount * types / np.maximum(size, 1)
        with np.errstate(divide="ignore"):
            return cls(classes, counts, np.log10(after), np.log10(after @ unseen), size, discount)

    def frequent(self, numbers: np.ndarray) -> np.ndarray:
        """The log probability of each frequent token, 0 for others."""
        found = self.classes[numbers]
        own = np.concatenate([[1.0], np.maximum(self.counts, 1) - self.discount]) / np.concatenate([[1.0], self.size[self.classes[1:]]])
        seen = np.concatenate([[True], self.counts > 0])
        before = last_known(found)
        score = self.after[before, found] + np.log10(own)[numbers]
        return np.where(numbers == 0, 0.0, np.where(seen[numbers], score, self.unknown[before]))


def _score_frequent(numbered: DataFrame, model: Model) -> DataFrame:
    """Per text: its tokens, and the sums over frequent ones."""
    sent = numbered.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.concatenate([[0], sent.value.counts])
        base = np.log10(counts + BASE_PRIOR)
        base[0] = 0
        for batch in batches:
            data, borders = flat_bytes(batch.column("numbers"))
            numbers, starts = data.view(np.uint16), borders[:-1] // 2  # no text is without an end token
            sums = [np.add.reduceat(v, starts) for v in ((counts > 0)[numbers].astype(np.int64), base[numbers], sent.value.frequent(numbers))]
            yield pa.record_batch(
                [*(batch.column(name) for name in ("row", "doc_id", "held_out")), pa.array(np.diff(borders) // 2), *map(pa.array, sums)],
                ["row", "doc_id", "held_out", "n_tokens", "n_known", "base", "score"],
            )

    rows = numbered.select("row", "doc_id", "held_out", "numbers")
    return rows.mapInArrow(
        run, "row bigint, doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base double, score double"
    )


def _table(values: np.ndarray) -> Column:
    """A constant array of doubles."""
    return F.from_json(F.lit(str(np.maximum(values, -1e9).ravel().tolist())), "array<double>")


def score_texts(docs: DataFrame) -> DataFrame:
    """Learn from the documents that aren't held out, then score every whole text.

    Returns one row per input row: doc_id, held_out, n_tokens, n_known (tokens
    that training holds), train_tokens, base_score (log10 probability by word
    frequency alone) and score (by the class model). Null and empty texts have
    an end token only. Repeated rows count again in training. Without any
    training text every token is unknown and its score 0.
    """
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col("doc_id").cast("bigint").alias("doc_id"),
        held_out(F.col("doc_id")).alias("held_out"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    counts = stored(count_tokens(texts.where("not held_out")), "token-counts")
    tokens, words, once, twice, ends = counts.selectExpr(
        "coalesce(sum(n), 0)", "count(1)", "count_if(n = 1)", "count_if(n = 2)", "sum(n) filter (where word = 0)"
    ).first()
    discount = once / (once + 2 * twice) if once and twice else 0.5

    top = counts.where("word <> 0").orderBy(F.desc("n"), "word").limit(FREQUENT - 1).toArrow()
    frequent = Frequent(
        np.concatenate([[END], top.column("word").to_numpy().view(np.uint64)]),
        np.concatenate([[ends or 0], top.column("n").to_numpy()]),
    )
    numbered = stored(number_tokens(texts, frequent), "numbered-tokens")
    training = numbered.where("not held_out")
    classes = find_classes(training, frequent)

    follows = np.zeros((CLASSES, CLASSES))
    np.add.at(follows, classes[1:], neighbour_counts(training, classes)[1:, 0])
    types = np.bincount(classes[1:][frequent.counts > 0], minlength=CLASSES)
    others = stored(join_classes(other_words(training, classes), follows), "other-words")
    for row in others.groupBy("class", "before").agg(F.sum("n").alias("n"), F.count_if("first").alias("words")).collect():
        follows[row["class"], row["before"]] += row["n"]
        types[row["class"]] += row["words"]
    model = Model.fit(classes, frequent.counts, follows, types, discount)

    known = others.where("first").select("word", "class", F.col("total").alias("n"))
    log_size = np.log10(np.maximum(model.size, 1))
    fit = F.get(_table(model.after - log_size), F.col("before") * F.lit(CLASSES) + F.col("class"))
    seen = F.col("n").isNotNull()
    rare = other_words(numbered, classes).join(known, "word", "left").groupBy("row").agg(
        F.count("n").alias("n_known"),
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + F.lit(BASE_PRIOR))).alias("base"),
        F.sum(F.when(seen, fit + F.log10(F.col("n") - F.lit(discount))).otherwise(F.get(_table(model.unknown), F.col("before").cast("int")))).alias("score"),
    )
    sums = _score_frequent(numbered, model).unionByName(rare, allowMissingColumns=True).groupBy("row").agg(
        F.max("doc_id").alias("doc_id"),
        F.max("held_out").alias("held_out"),
        *(F.sum(name).alias(name) for name in ("n_tokens", "n_known", "base", "score")),
    )
    whole = float(np.log10(tokens + BASE_PRIOR * (words + 1)))
    return sums.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(tokens).cast("bigint").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * F.lit(whole)).alias("base_score"),
        "score",
    )
