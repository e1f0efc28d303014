"""Removal of long byte strings that a corpus holds before, found with suffix arrays.

Every string of ``WINDOW`` bytes holds an anchor: the 32 bytes in it whose
hash is smallest. Equal strings have equal anchors, so occurrences meet by
their anchor's hash. What stands around an anchor is its context: all windows
that hold the anchor. Contexts that are equal throughout are settled at once,
for all but the first are repeats. Where an anchor has different contexts, as
at the ends of a passage or around an edit, the contexts' texts are suffix
sorted, and strings with a common prefix of a whole window are repeats of the
first of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import flat_bytes, text_slices, whole_groups
from tidemark.llm.rolling import StretchHashes, anchors
from tidemark.llm.suffix_sort import repeated_windows
from tidemark.session import stored

WINDOW = 100
ANCHOR = 32
#: Bytes of text hashed at a time; each takes some hundred bytes of memory meanwhile.
HASHED_BYTES = 1 << 18
#: Bytes of contexts that one suffix sort takes; a single anchor's contexts may be more.
SHARD_BYTES = 1 << 20
FOUND = "key bigint, context bigint, doc_id bigint, place bigint"
SPANS = "key bigint, doc_id bigint, place bigint"


def place_of(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A stretch of up to 255 bytes as one number that sorts by its start."""
    return (start << 8) | (end - start)


def contexts(doc_ids: np.ndarray, data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each anchor's hash, its context's hash, its document and the context's place in it."""
    hashes = StretchHashes(data)
    left = np.arange(len(data) - WINDOW + 1)
    owner = np.repeat(np.arange(len(doc_ids)), np.diff(borders))
    usable = owner[: len(left)] == owner[WINDOW - 1 :]
    keys = hashes.every(ANCHOR)
    at = anchors(keys, WINDOW - ANCHOR + 1, usable)
    own = owner[at]
    start = np.maximum(at - (WINDOW - ANCHOR), borders[own])
    end = np.minimum(at + WINDOW, borders[own + 1])
    # The anchor's place in its context is part of the hash.
    context = hashes.of(start, end) + (at - start).astype(np.uint64)
    return keys[at], context, doc_ids[own], place_of(start - borders[own], end - borders[own])


def _find_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contexts of the documents' anchors; of equal ones in a slice only the first goes on.

    The others are repeats already. They go out with context 0 and a key of
    their own, so that a very common passage spreads over all tasks.
    """
    for batch in text_slices(batches):
        found = []
        for piece in text_slices([batch], size=HASHED_BYTES):
            data, borders = flat_bytes(piece.column("text"))
            if len(data) >= WINDOW:
                found.append(contexts(piece.column("doc_id").to_numpy(), data, borders))
        if not found:
            continue
        key, context, doc, place = map(np.concatenate, zip(*found))
        order = np.lexsort((place, doc, context, key))
        key, context, doc, place = key[order], context[order], doc[order], place[order]
        leads = np.ones(len(key), bool)
        leads[1:] = (key[1:] != key[:-1]) | (context[1:] != context[:-1])
        lead = np.maximum.accumulate(np.where(leads, np.arange(len(key)), 0))
        again = ~leads
        context[again] = 0
        key[again] = (doc[again] * 8191 + place[again]).astype(np.uint64)
        # A repeated row's stretches are the same stretches, not repeats.
        keep = leads | (doc != doc[lead]) | (place != place[lead])
        yield _batch(FOUND, key[keep].view(np.int64), context[keep].view(np.int64), doc[keep], place[keep])


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tell repeats from contexts to compare, reading contexts sorted by key, context, document and place.

    Rows without a key are repeats. Rows with one are first occurrences of
    contexts whose anchor has others too. Only the latest first occurrence is
    held, whatever the number of rows under a key.
    """
    held: tuple[int, int, int, int] | None = None  # key, context, document, place
    told = False  # whether the held one went out
    for batch in batches:
        key, context, doc, place = (batch.column(i).to_numpy() for i in range(4))
        local = context == 0
        repeats = [(doc[local], place[local])]
        key, context, doc, place = (x[~local] for x in (key, context, doc, place))
        if held is not None:
            key, context, doc, place = (np.append(np.int64(h), x) for h, x in zip(held, (key, context, doc, place)))
        if len(key):
            leads = np.ones(len(key), bool)
            leads[1:] = (key[1:] != key[:-1]) | (context[1:] != context[:-1])
            lead = np.maximum.accumulate(np.where(leads, np.arange(len(key)), 0))
            again = ~leads & ((doc != doc[lead]) | (place != place[lead]))
            repeats.append((doc[again], place[again]))
            first = np.flatnonzero(leads)
            alike = key[first][1:] == key[first][:-1]
            mixed = np.append(False, alike) | np.append(alike, False)
            held = tuple(int(x[first[-1]]) for x in (key, context, doc, place))
            last_told = bool(mixed[-1]) or (len(first) == 1 and told)
            if told:
                mixed[0] = False
            told = last_told
            some = first[mixed]
            yield _batch(SPANS, key[some], doc[some], place[some])
        again_doc, again_place = (np.concatenate(x) for x in zip(*repeats))
        yield pa.record_batch(
            [pa.nulls(len(again_doc), pa.int64()), pa.array(again_doc), pa.array(again_place)], ["key", "doc_id", "place"]
        )


def _cut_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts of the contexts to compare."""
    for batch in text_slices(batches):
        data, borders = flat_bytes(batch.column("text"))
        found = batch.column("found")
        counts = np.diff(found.offsets.to_numpy())
        key, place = (found.flatten().field(i).to_numpy() for i in range(2))
        start = place >> 8
        begin = np.repeat(borders[:-1], counts) + start
        whole = data.tobytes()
        stretches = [whole[a:b] for a, b in zip(begin.tolist(), (begin + (place & 255)).tolist())]
        yield pa.record_batch(
            [
                pa.array(key),
                pa.array(np.repeat(batch.column("doc_id").to_numpy(), counts)),
                pa.array(start),
                pa.array(stretches, pa.binary()),
            ],
            ["key", "doc_id", "start", "stretch"],
        )


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Suffix sort the contexts of whole keys, shard by shard, and tell their repeated windows as stretches."""
    for table in whole_groups(batches, "key", "stretch", SHARD_BYTES):
        doc, start = table.column("doc_id").to_numpy(), table.column("start").to_numpy()
        stretch, offset = repeated_windows(table.column("stretch").to_pylist(), doc, start, WINDOW)
        if not len(stretch):
            continue
        order = np.lexsort((offset, stretch))
        stretch, offset = stretch[order], offset[order]
        opens = np.ones(len(stretch), bool)
        opens[1:] = (stretch[1:] != stretch[:-1]) | (offset[1:] != offset[:-1] + 1)
        closes = np.append(opens[1:], True)
        begin = start[stretch[opens]]
        place = place_of(begin + offset[opens], begin + offset[closes] + WINDOW)
        yield pa.record_batch([pa.array(doc[stretch[opens]]), pa.array(place)], ["doc_id", "place"])


def joined_spans(places: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Places as the fewest stretches (start, end) that cover them, within ``size`` bytes."""
    if not len(places):
        return []
    start = np.sort(places)
    end = np.maximum.accumulate(np.minimum((start >> 8) + (start & 255), size))
    start = start >> 8
    opens = np.append(True, start[1:] > end[:-1])
    return list(zip(start[opens].tolist(), end[np.append(opens[1:], True)].tolist()))


def _split(text: str | None, places: pa.Scalar) -> tuple[int, list[tuple[int, int]], bytes]:
    """A text's size in bytes, its repeated stretches and what is left without them."""
    data = (text or "").encode()
    spans = joined_spans(np.array(places.values if places.is_valid else [], np.int64), len(data))
    parts, done = [], 0
    for start, end in spans:
        parts.append(data[done:start])
        done = end
    return len(data), spans, b"".join([*parts, data[done:]])


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    for batch in text_slices(batches):
        rows = [_split(*row) for row in zip(batch.column("text").to_pylist(), batch.column("places"))]
        removed = [[{"start": a, "end": b} for a, b in spans] for _, spans, _ in rows]
        yield pa.record_batch(
            [
                batch.column("doc_id"),
                pa.array([size for size, _, _ in rows], pa.int64()),
                pa.array(removed, pa.list_(span)),
                pa.array([kept for _, _, kept in rows], pa.binary()),
            ],
            ["doc_id", "n_bytes", "removed", "kept"],
        )


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove every byte that lies in a string of ``WINDOW`` bytes that also starts earlier in the corpus.

    Earlier is in a document with a smaller doc_id, or before it in the same
    one; overlapping strings count, and all are judged on the input. Returns
    one row per input row: doc_id, n_bytes, removed (array of start and end)
    and kept (the remaining bytes, which may end within a character).

    Null texts count as empty. Rows without doc_id have no place in the order
    and stay whole. A row repeated with its doc_id is the same document, not a
    copy; doc_id should name one text.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    return texts.join(_repeated_places(texts), "doc_id", "left").mapInArrow(
        _report, "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"
    )


def drop_repeats(docs: DataFrame) -> DataFrame:
    """The documents with all their columns, ``text`` being what ``remove_repeats`` leaves of it.

    Characters cut in two are dropped, and so are documents of which no more
    than white space is left. Documents without a repeat stay as they are.
    """
    places = _repeated_places(docs.select(F.col("doc_id").cast("bigint"), "text"))
    # A struct keeps the documents' own columns apart from the helper's.
    names = docs.columns
    rows = docs.select(F.struct(*names).alias("row"), F.col("doc_id").cast("bigint").alias("doc_id"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = batch.column("row")
            columns = dict(zip(names, row.flatten()))
            texts = zip(columns["text"].to_pylist(), batch.column("places"))
            kept = [_split(*x)[2].decode("utf-8", "ignore") if x[1].is_valid else x[0] for x in texts]
            columns["text"] = pa.array(kept, pa.string())
            some = pa.array([not places.is_valid or bool(t.strip()) for t, places in zip(kept, batch.column("places"))])
            yield pa.RecordBatch.from_pydict(columns).filter(some)

    return rows.join(places, "doc_id", "left").mapInArrow(run, docs.schema)


def _repeated_places(texts: DataFrame) -> DataFrame:
    """(doc_id, places) of the documents with repeated stretches, which may overlap."""
    named = texts.where("doc_id is not null").withColumn("text", F.coalesce("text", F.lit("")))
    found = stored(
        named.mapInArrow(_find_contexts, FOUND)
        .repartition("key")
        .sortWithinPartitions("key", "context", "doc_id", "place")
        .mapInArrow(_settle, SPANS),
        "repeated-contexts",
    )
    asked = found.where("key is not null").groupBy("doc_id").agg(F.collect_set(F.struct("key", "place")).alias("found"))
    compared = (
        named.join(asked, "doc_id")
        .mapInArrow(_cut_contexts, "key bigint, doc_id bigint, start bigint, stretch binary")
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(_compare, "doc_id bigint, place bigint")
    )
    spans = found.where("key is null").select("doc_id", "place").unionByName(compared)
    return spans.groupBy("doc_id").agg(F.collect_list("place").alias("places"))


def _batch(schema: str, *columns: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c) for c in columns], [name.split()[0] for name in schema.split(", ")])
