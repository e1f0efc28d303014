"""Token counts of whole texts, merging many words at once in numpy.

The words of a batch that were not counted before lie one after another in a
flat array of symbols. In each step every word applies its own lowest-ranked
pair, at all places where the word holds it; words without a pair left leave
the arrays with their number of symbols. A merged symbol only takes part in
later merges, so the counts equal those of merging one pair at a time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tidemark.llm.batches import map_texts
from tidemark.llm.word_vocabulary import FILE, WordVocabulary, chunks, load_word_vocabulary, vocabulary_path

#: Words and chunks whose count a task remembers; a full cache starts anew, and a task's end frees it.
CACHED = 500_000
NONE = np.iinfo(np.int32).max


class Counter:
    """Counts tokens, remembering the counts of the words and chunks it has seen."""

    def __init__(self, vocabulary: WordVocabulary):
        self.vocabulary = vocabulary
        self.width = len(vocabulary.strings)
        pairs = np.array([a * self.width + b for a, b in vocabulary.merges], np.int64)
        order = np.argsort(pairs)
        self.pairs = pairs[order]
        self.ranks = np.array([rank for rank, _ in vocabulary.merges.values()], np.int32)[order]
        self.merged = np.zeros(self.ranks.max(initial=0) + 1, np.int32)
        for rank, symbol in vocabulary.merges.values():
            self.merged[rank] = symbol
        self.inner = np.array(vocabulary.inner, np.int32)
        self.final = np.array(vocabulary.final, np.int32)
        self.words: dict[str, int] = {}
        self.seen: dict[str, int] = {}

    def _ranks(self, symbols: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The merge rank of each symbol with its right neighbour in the same word."""
        keys = symbols[:-1].astype(np.int64) * self.width + symbols[1:]
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        ranks = np.full(len(symbols), NONE, np.int32)
        ranks[:-1] = np.where((self.pairs[at] == keys) & ~last[:-1], self.ranks[at], NONE)
        return ranks

    def merged_lengths(self, words: list[str]) -> np.ndarray:
        """How many symbols each non-empty word keeps when no merge applies any more."""
        encoded = [word.encode() for word in words]
        counts = np.fromiter(map(len, encoded), np.int64, len(words))
        result = counts.copy()
        data = np.frombuffer(b"".join(encoded), np.uint8)
        symbols = self.inner[data]
        ends = np.cumsum(counts) - 1
        symbols[ends] = self.final[data[ends]]
        number = np.arange(len(words))
        while len(number):
            starts = np.cumsum(counts) - counts
            last = np.zeros(len(symbols), bool)
            last[starts + counts - 1] = True
            ranks = self._ranks(symbols, last)
            best = np.minimum.reduceat(ranks, starts)
            live = best < NONE
            result[number[~live]] = counts[~live]
            keep = np.repeat(live, counts)
            symbols, ranks = symbols[keep], ranks[keep]
            counts, number, best = counts[live], number[live], best[live]
            if not len(number):
                break
            hit = ranks == np.repeat(best, counts)
            # In a run like "aaaa" hits overlap: every second one from the left counts.
            place = np.arange(len(hit))
            hit &= (place - np.maximum.accumulate(np.where(hit, -1, place))) % 2 == 1
            symbols[hit] = self.merged[ranks[hit]]
            gone = np.zeros(len(symbols), bool)
            gone[1:] = hit[:-1]
            counts = counts - np.add.reduceat(gone, np.cumsum(counts) - counts, dtype=np.int64)
            symbols = symbols[~gone]
        return result

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text."""
        parts = [chunks(text) for text in texts]
        new = set().union(*parts).difference(self.seen)
        if len(self.seen) + len(new) > CACHED:
            self.seen.clear()
            new = set().union(*parts)
        if len(self.words) > CACHED:
            self.words.clear()
        pieces = {part: self.vocabulary.pieces(part) for part in new}
        unknown = list({p for found in pieces.values() for p in found if isinstance(p, str)}.difference(self.words))
        if unknown:
            self.words.update(zip(unknown, self.merged_lengths(unknown).tolist()))
        for part, found in pieces.items():
            self.seen[part] = sum(1 if isinstance(p, int) else self.words[p] for p in found)
        return [sum(map(self.seen.__getitem__, part)) for part in parts]


def count_tokens(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Count the tokens of every whole text: (doc_id, n_bytes, n_tokens), one row per input row.

    Null and empty texts have 0 tokens; repeated rows are counted each.
    ``folder`` holds the vocabulary file on every machine and defaults to
    ``$TOKENIZER_DIR``.
    """

    ready: list[Counter] = []  # empty when a task starts

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        if not ready:
            ready.append(Counter(load_word_vocabulary(vocabulary_path(FILE, folder))))
        texts = batch.column("text")
        counts = ready[0].count(texts.to_pylist())
        sizes = pc.binary_length(texts).cast(pa.int64())
        return pa.record_batch(
            [batch.column("doc_id"), sizes, pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"]
        )

    return map_texts(docs, work, "doc_id bigint, n_bytes bigint, n_tokens bigint")
