"""Arrow batches of texts, cut so that one task never holds many long texts at once."""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of text that a task works on at a time; a single longer text is a slice of its own.
SLICE_BYTES = 2 << 20


def text_slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows holding about ``size`` bytes of ``column``."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def map_texts(
    docs: DataFrame,
    work: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Run ``work`` over slices of (doc_id, text), null texts read as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_slices(batches):
            yield work(piece)

    texts = docs.select(
        F.col(id_column).cast("bigint").alias("doc_id"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
    )
    return texts.mapInArrow(run, schema)


def document_key() -> Column:
    """The doc_id of a row or, without one, a number made of its text that lies above all usual ids."""
    made = F.xxhash64("text").bitwiseAND(F.lit((1 << 61) - 1)).bitwiseOR(F.lit(1 << 61))
    return F.coalesce(F.col("doc_id").cast("bigint"), made)


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes in a row, and where each text starts, with the end of the last."""
    encoded = texts.cast(pa.large_binary())
    offsets = np.frombuffer(encoded.buffers()[1], np.int64)[encoded.offset : encoded.offset + len(encoded) + 1]
    data = np.frombuffer(encoded.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def whole_groups(
    batches: Iterable[pa.RecordBatch], group: str, weighed: str | None, least: int
) -> Iterator[pa.Table]:
    """Gather batches sorted by ``group`` into tables that end where a group ends.

    A table holds ``least`` rows, or bytes of column ``weighed``, and the rest
    of its last group.
    """
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        held.append(batch)
        size += pc.sum(pc.binary_length(batch.column(weighed))).as_py() or 0 if weighed else batch.num_rows
        if size < least:
            continue
        table = pa.Table.from_batches(held)
        groups = table.column(group).to_numpy()
        cut = int(np.searchsorted(groups, groups[-1]))
        if cut:
            yield table.slice(0, cut)
            held, size = table.slice(cut).to_batches(), 0
    if held:
        yield pa.Table.from_batches(held)


def id_bytes(ids: Iterable[int]) -> bytes:
    """Token ids as little-endian 32-bit integers, the form in which caches keep and join them."""
    return array("i", ids).tobytes()


def list_column(rows: list[bytes]) -> pa.ListArray:
    """An array<int> column from each row's ``id_bytes``."""
    offsets = np.zeros(len(rows) + 1, np.int32)
    np.cumsum([len(row) // 4 for row in rows], out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(rows), "<i4")))


def joined(parts: list[str], seen: dict[str, bytes], fill: Callable[[set[str]], None]) -> bytes:
    """The parts' ids in a row; ``fill`` adds those that ``seen`` lacks."""
    found = list(map(seen.get, parts))
    if None in found:
        fill({part for part, ids in zip(parts, found) if ids is None})
        found = list(map(seen.__getitem__, parts))
    return b"".join(found)
