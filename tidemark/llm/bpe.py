"""BPE encoding and decoding of whole texts with the word-level vocabulary.

Merges of a word are taken from a priority queue of merge ranks over a doubly
linked list of symbols; entries whose symbols have merged meanwhile are
skipped when they come up. Decoding joins the vocabulary's strings.
"""

from __future__ import annotations

from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tidemark.llm.batches import id_bytes, list_column, map_texts
from tidemark.llm.word_vocabulary import FILE, WordVocabulary, chunks, load_word_vocabulary, vocabulary_path

#: Chunks and words whose ids a task remembers; a full cache starts anew, and a task's end frees it.
CACHED = 200_000


def merge_symbols(symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """Merge adjacent symbols, lowest rank first and leftmost first among equals, until none applies."""
    symbols = list(symbols)
    count = len(symbols)
    after = list(range(1, count + 1))
    before = list(range(-1, count))
    queue = []
    for i in range(count - 1):
        if found := merges.get((symbols[i], symbols[i + 1])):
            queue.append((found[0], i, symbols[i], symbols[i + 1], found[1]))
    heapify(queue)
    while queue:
        _, i, left, right, merged = heappop(queue)
        j = after[i]
        if symbols[i] != left or j >= count or symbols[j] != right:
            continue  # stale: one of the two has merged since
        symbols[i], symbols[j] = merged, -1
        after[i] = k = after[j]
        before[k] = i
        if k < count and (found := merges.get((merged, symbols[k]))):
            heappush(queue, (found[0], i, merged, symbols[k], found[1]))
        h = before[i]
        if h >= 0 and (found := merges.get((symbols[h], merged))):
            heappush(queue, (found[0], h, symbols[h], merged, found[1]))
    return [s for s in symbols if s >= 0]


class Words(dict[str | int, bytes]):
    """The ids of each piece met so far; a new one is merged when it is looked up."""

    def __init__(self, vocabulary: WordVocabulary):
        self.vocabulary = vocabulary

    def __missing__(self, piece: str | int) -> bytes:
        if isinstance(piece, int):
            return id_bytes([piece])
        if len(self) >= CACHED:
            self.clear()
        ids = id_bytes(merge_symbols(self.vocabulary.first_symbols(piece), self.vocabulary.merges))
        self[piece] = ids
        return ids


class Encoder(dict[str, bytes]):
    """Encodes texts, remembering the ids of each stretch between spaces; a new one is encoded when looked up."""

    def __init__(self, vocabulary: WordVocabulary):
        self.words = Words(vocabulary)

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= CACHED:
            self.clear()
        self[chunk] = ids = b"".join(map(self.words.__getitem__, self.words.vocabulary.pieces(chunk)))
        return ids

    def encode(self, text: str) -> bytes:
        """The token ids of a whole text, as ``id_bytes``."""
        return b"".join(map(self.__getitem__, chunks(text)))


def encode(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Encode every whole text: (doc_id, token_ids array<int>), one row per input row.

    Null and empty texts have no tokens. Repeated rows are encoded each; other
    columns are left out. ``folder`` holds the vocabulary file on every
    machine and defaults to ``$TOKENIZER_DIR``.
    """

    ready: list[Encoder] = []  # empty when a task starts

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        if not ready:
            ready.append(Encoder(load_word_vocabulary(vocabulary_path(FILE, folder))))
        ids = list_column([ready[0].encode(text) for text in batch.column("text").to_pylist()])
        return pa.record_batch([batch.column("doc_id"), ids], ["doc_id", "token_ids"])

    return map_texts(docs, work, "doc_id bigint, token_ids array<int>")


def _texts(ids: pa.ListArray, strings: list[str]) -> pa.Array:
    """The text of each list of ids: the vocabulary's strings with a space between them."""
    words = list(map(strings.__getitem__, ids.flatten().to_numpy().tolist()))
    ends = np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy()).tolist()
    return pa.array([" ".join(words[a:b]) for a, b in zip([0, *ends], ends)], pa.string())


def decode(tokens: DataFrame, folder: str | None = None) -> DataFrame:
    """Turn ``token_ids`` back into text: (doc_id, token_ids, text), one row per input row.

    The text is the vocabulary's strings with a space between tokens, as this
    vocabulary has no decoder of its own; end-of-word marks stay. Null
    ``token_ids`` give an empty text.
    """

    def run(batches):
        strings = load_word_vocabulary(vocabulary_path(FILE, folder)).strings
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                piece = batch.slice(start, 500)
                columns = [piece.column("doc_id"), piece.column("token_ids"), _texts(piece.column("token_ids"), strings)]
                yield pa.record_batch(columns, ["doc_id", "token_ids", "text"])

    return tokens.select("doc_id", "token_ids").mapInArrow(run, "doc_id bigint, token_ids array<int>, text string")


def round_trip(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """What ``decode`` makes of ``encode``: (doc_id, token_ids, text).

    Both run in one Python worker, which halves the workers' memory.
    """
    ready: list[Encoder] = []  # empty when a task starts

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        if not ready:
            ready.append(Encoder(load_word_vocabulary(vocabulary_path(FILE, folder))))
        ids = list_column([ready[0].encode(text) for text in batch.column("text").to_pylist()])
        texts = _texts(ids, ready[0].words.vocabulary.strings)
        return pa.record_batch([batch.column("doc_id"), ids, texts], ["doc_id", "token_ids", "text"])

    return map_texts(docs, work, "doc_id bigint, token_ids array<int>, text string")
