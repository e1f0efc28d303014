"""Find benchmark items in documents, allowing for a few edits.

An item with an error budget of k edits is split into k + 1 pieces. Any copy
within the budget holds one of them unchanged, so documents are searched for
all pieces at once, and only around the hits the whole item is compared, with
Myers' bit-parallel edit distance.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import document_key, map_texts

#: One edit is allowed for each so many characters of an item.
CHARACTERS_PER_EDIT = 20
#: Characters of items searched in one pass over the documents, which bounds what a task is sent.
BLOCK_CHARACTERS = 8 << 20


def plain(text: str) -> str:
    """A text without case and with single spaces, as items and documents are compared."""
    return " ".join(text.casefold().split())


def pieces(item: str, budget: int) -> Iterator[tuple[int, str]]:
    """Split an item into ``budget + 1`` pieces of nearly equal length: (start, piece)."""
    cuts = [len(item) * i // (budget + 1) for i in range(budget + 2)]
    return ((start, item[start:end]) for start, end in zip(cuts, cuts[1:]))


def best_match(item: str, text: str) -> tuple[int, int]:
    """The least edit distance between ``item`` and a stretch of ``text``, and where the first such stretch ends.

    The columns of the distance table are kept as bit vectors of vertical
    differences; integers of any length hold items of any length.
    """
    masks: dict[str, int] = defaultdict(int)
    for i, character in enumerate(item):
        masks[character] |= 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down = full, 0
    distance = best = len(item)
    end = 0
    for i, character in enumerate(text, 1):
        match = masks.get(character, 0)
        diagonal = (((match & up) + up) ^ up) | match | down
        plus, minus = (down | ~(diagonal | up)) & full, up & diagonal
        if plus & top:
            distance += 1
        elif minus & top:
            distance -= 1
        plus, minus = plus << 1, minus << 1  # a match may start anywhere, so the top row stays 0
        up, down = (minus | ~(diagonal | plus)) & full, plus & diagonal & full
        if distance < best:
            best, end = distance, i
    return best, end


def stands_alone(text: str, start: int, end: int) -> bool:
    """Whether a stretch neither begins nor ends inside a word."""
    before, after = text[max(0, start - 1) : start + 1], text[end - 1 : end + 1]
    return not (start and before.isalnum()) and not (end < len(text) and after.isalnum())


class ItemSearch:
    """Searches texts for a block of items."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items = items
        places: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for number, (_, item) in enumerate(items):
            for start, piece in pieces(item, len(item) // CHARACTERS_PER_EDIT):
                places[piece].append((number, start))
        self.automaton = ahocorasick.Automaton()
        for piece, found in places.items():
            self.automaton.add_word(piece, (len(piece), found))
        self.automaton.make_automaton()

    def find(self, text: str) -> Iterator[tuple[int, int, int]]:
        """The items in a plain text: (item id, distance, end of the closest match in the plain text)."""
        starts: dict[int, set[int]] = defaultdict(set)
        for end, (length, found) in self.automaton.iter(text):
            for number, start in found:
                starts[number].add(end + 1 - length - start)
        for number, where in starts.items():
            item_id, item = self.items[number]
            budget = len(item) // CHARACTERS_PER_EDIT
            if not budget:
                ends = (start + len(item) for start in sorted(where) if stands_alone(text, start, start + len(item)))
                if (end := next(ends, None)) is not None:
                    yield item_id, 0, end
                continue
            best = (budget + 1, 0)
            window_start = window_end = -1
            # Hits whose windows overlap share one comparison.
            for start in [*sorted(where), None]:
                if start is not None and window_end >= 0 and start - budget <= window_end:
                    window_end = start + len(item) + budget
                    continue
                if window_end >= 0:
                    distance, end = best_match(item, text[max(0, window_start) : window_end])
                    best = min(best, (distance, max(0, window_start) + end))
                if start is None or best[0] == 0:
                    break
                window_start, window_end = start - budget, start + len(item) + budget
            if best[0] <= budget:
                yield item_id, *best


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The items in blocks of bounded size, read one partition at a time."""
    items = benchmark.select(F.col("item_id").cast("bigint"), F.col("text")).where("text is not null")
    block: list[tuple[int, str]] = []
    size = 0
    for item_id, text in items.distinct().toLocalIterator():
        if not (text := plain(text)):
            continue
        block.append((item_id, text))
        size += len(text)
        if size >= BLOCK_CHARACTERS:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items found in documents: (doc_id, item_id, distance, match_end), one row per pair.

    Case and the amount of white space don't matter. ``distance`` is the
    number of edits of the closest match, at most one per
    ``CHARACTERS_PER_EDIT`` characters, and ``match_end`` where it ends in the
    document's plain text. Items too short for an edit must stand in the text
    as they are, not inside a longer word. Null texts hold nothing and null or
    blank items are never found. Repeated documents and items give a row each;
    an empty benchmark gives none.

    The benchmark is a stated query set: it is sent to the tasks in blocks of
    ``BLOCK_CHARACTERS``, with one pass over the documents for each block, and
    documents are never shuffled.
    """
    schema = "doc_id bigint, item_id bigint, distance int, match_end int"
    found = docs.sparkSession.createDataFrame([], schema)
    for items in _blocks(benchmark):
        found = found.unionByName(_search(docs, items, schema))
    return found


def _search(docs: DataFrame, items: list[tuple[int, str]], schema: str) -> DataFrame:
    sent = docs.sparkSession.sparkContext.broadcast(items)
    ready: list[ItemSearch] = []

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        if not ready:
            ready.append(ItemSearch(sent.value))
        rows = [
            (doc_id, *match)
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist())
            for match in ready[0].find(plain(text))
        ]
        columns = zip(*rows) if rows else ([], [], [], [])
        kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32())
        return pa.record_batch(
            [pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "item_id", "distance", "match_end"]
        )

    return map_texts(docs, work, schema)


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, all columns as they are, without those that hold a benchmark item.

    Rows without a doc_id are judged by their text like all others. Documents
    with a null or empty text stay.
    """
    rows = docs.withColumn("_document", document_key())
    leaks = find_leaks(rows.select(F.col("_document").alias("doc_id"), "text"), benchmark)
    return rows.join(leaks.select(F.col("doc_id").alias("_document")).distinct(), "_document", "left_anti").select(*docs.columns)
