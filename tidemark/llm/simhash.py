"""SimHash near-duplicates: fingerprints of whole texts, linked within a bit distance.

Two fingerprints at most ``MAX_BITS`` apart agree on two of six bit blocks at
least, so each distinct fingerprint is filed under its fifteen pairs of
blocks. The fingerprints filed together are compared bit by bit: a batch is
stored as 64 bit planes, each word of a plane holding one bit of 64
fingerprints, and counters made of bit planes add up the differences of 64
pairs at a time. Words whose pairs have all passed the distance are dropped.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import document_key, map_texts, whole_groups
from tidemark.operators.components import connected_components
from tidemark.session import stored

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
#: The first bits of the six blocks, and the end of the last.
BLOCKS = (0, 11, 22, 33, 43, 53, 64)
#: Fingerprints filed together that one group compares; larger sets are dealt out as pairs of parts.
PART = 4096
#: (fingerprint, word of 64 others) comparisons made at once.
LANES = 1 << 15
ALL = np.uint64(0xFFFF_FFFF_FFFF_FFFF)
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def fingerprint(text: str) -> int:
    """The SimHash of a text's word shingles, as an unsigned number; 0 without words."""
    words = _WORD.findall(text.translate(_LOWER).encode())
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]).tolist()
    digest = xxhash.xxh64_intdigest
    if len(words) <= SHINGLE_WORDS:
        return digest(joined, SEED)
    starts = [0, *ends]
    hashes = np.array(
        [digest(joined[a : b - 1], SEED) for a, b in zip(starts, ends[SHINGLE_WORDS - 1 :])], np.uint64
    )
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    return int.from_bytes(np.packbits(2 * bits.sum(0, dtype=np.int64) > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint as a signed long) of every whole text; null texts count as empty."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        prints = np.array([fingerprint(text) for text in batch.column("text").to_pylist()], np.uint64)
        return pa.record_batch([batch.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    return map_texts(docs, work, "doc_id bigint, fingerprint bigint")


def bit_planes(values: np.ndarray) -> np.ndarray:
    """A (64, words) array: bit ``i % 64`` of word ``i // 64`` of plane ``p`` is bit ``p`` of value ``i``."""
    padded = np.zeros(-(-len(values) // 64) * 64, np.uint64)
    padded[: len(values)] = values
    bits = np.unpackbits(padded.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view("<u8").astype(np.uint64)


def near(planes: np.ndarray, values: np.ndarray, words: np.ndarray, live: np.ndarray) -> np.ndarray:
    """For each value, which fingerprints of one word of the planes are within ``MAX_BITS`` of it.

    ``live`` marks the fingerprints to compare; the result keeps the near ones
    among them. Three planes count differences up to seven, and a fourth
    remembers those that passed it.
    """
    result = np.zeros_like(live)
    at = np.arange(len(values))
    one, two, four, over = (np.zeros(len(values), np.uint64) for _ in range(4))
    for plane in range(64):
        same = np.where((values >> np.uint64(plane)) & np.uint64(1), ALL, np.uint64(0))
        carry = planes[plane][words] ^ same
        one, carry = one ^ carry, one & carry
        two, carry = two ^ carry, two & carry
        four, carry = four ^ carry, four & carry
        over |= carry | (four & (one | two))  # more than four
        if plane % 8 == 7:
            keep = (live & ~over) != 0
            if not keep.all():
                at, values, words, live = at[keep], values[keep], words[keep], live[keep]
                one, two, four, over = one[keep], two[keep], four[keep], over[keep]
            if not len(at):
                return result
    result[at] = live & ~over
    return result


def links_within(groups: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes (a, b) that join all near fingerprints of each group; ``groups`` is sorted.

    Pairs that are joined already through others are left out, so a group
    never gives more links than it has fingerprints.
    """
    count = len(groups)
    ends = np.searchsorted(groups, groups, side="right")
    planes = bit_planes(prints)
    label = np.arange(count)
    found_a, found_b = [], []
    place = np.arange(count)
    first, last = (place + 1) // 64, (ends - 1) // 64
    spans = np.where(ends > place + 1, last - first + 1, 0)
    until = np.cumsum(spans)
    for start in range(0, int(until[-1]) if count else 0, LANES):
        lane = np.arange(start, min(start + LANES, int(until[-1])))
        row = np.searchsorted(until, lane, side="right")
        word = first[row] + lane - (until[row] - spans[row])
        low = np.clip(row + 1 - word * 64, 0, 63).astype(np.uint64)
        high = np.clip(ends[row] - word * 64, 1, 64).astype(np.uint64)
        live = (ALL << low) & (ALL >> (np.uint64(64) - high))
        hit = near(planes, prints[row], word, live)
        some = np.flatnonzero(hit)
        for part in range(0, len(some), 4096):
            lanes = some[part : part + 4096]
            bits = np.unpackbits(hit[lanes].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            at, bit = np.nonzero(bits)
            a, b = row[lanes[at]], word[lanes[at]] * 64 + bit
            while len(a := a[(apart := label[a] != label[b])]):
                b = b[apart]
                # Each label joins one smaller label at a time; chains are then followed to their end.
                big, small = np.maximum(label[a], label[b]), np.minimum(label[a], label[b])
                _, pick = np.unique(big, return_index=True)
                found_a.append(a[pick])
                found_b.append(b[pick])
                root = np.arange(count)
                root[big[pick]] = small[pick]
                while (root[root] != root).any():
                    root = root[root]
                label = root[label]
    if not found_a:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(found_a), np.concatenate(found_b)


def near_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) between nodes whose fingerprints are near: joined links reach every near pair.

    ``prints`` holds distinct fingerprints with a node id each.
    """
    keys = []
    for number, (i, j) in enumerate(combinations(range(6), 2)):
        kept = sum((1 << BLOCKS[k + 1]) - (1 << BLOCKS[k]) for k in (i, j))
        kept -= (1 << 64) if kept >= 1 << 63 else 0
        keys.append(F.xxhash64(F.lit(number), F.col("fingerprint").bitwiseAND(F.lit(kept))))
    filed = prints.select("node", "fingerprint", F.explode(F.array(*keys)).alias("key"))
    sizes = filed.groupBy("key").count().where("count > 1")
    parts = F.ceil(F.col("count") / PART).cast("int")
    own = F.pmod(F.xxhash64("node"), parts).cast("int")
    # A set of several parts is compared as all pairs of them, each a group of its own.
    other = F.explode(F.sequence(F.lit(0), F.greatest(parts - 1, F.lit(0))))
    groups = (
        filed.join(sizes, "key")
        .select("node", "fingerprint", "key", own.alias("own"), other.alias("other"))
        .select("node", "fingerprint", F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("group"))
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "group", None, 1 << 16):
            node = table.column("node").to_numpy()
            values = table.column("fingerprint").to_numpy().view(np.uint64)
            a, b = links_within(table.column("group").to_numpy(), values)
            yield pa.record_batch([pa.array(node[a]), pa.array(node[b])], ["a", "b"])

    return groups.repartition("group").sortWithinPartitions("group").mapInArrow(compare, "a bigint, b bigint")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents by near fingerprints: (doc_id, fingerprint long, component_id), one row per input row.

    ``component_id`` is the smallest doc_id that a document reaches over links
    between fingerprints, itself included. Texts without words have
    fingerprint 0 and are linked like any other. Repeated rows and texts share
    a fingerprint and are compared once. A row without doc_id is grouped like
    others but never names a group, unless its group has no id at all; the
    group's id is null then.
    """
    # Fingerprints are read twice, so they are written once.
    prints = stored(fingerprints(docs), "fingerprints")
    # The smallest doc_id stands for a fingerprint; one seen only without id gets no node and no links.
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    components = connected_components(near_links(nodes.where("node is not null")))
    named = nodes.join(components, "node", "left").select(
        F.col("fingerprint").alias("print"), F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(named, F.col("fingerprint") == F.col("print")).select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents, all columns as they are, without those whose group has a smaller doc_id.

    Rows that repeat a doc_id are one document, so they stay or go together.
    Rows without a doc_id come after all others, and of those with equal texts
    one is left. Null and empty texts are copies of each other.
    """
    nameless = docs.where("doc_id is null").dropDuplicates(["text"])
    rows = docs.where("doc_id is not null").unionByName(nameless).withColumn("_document", document_key())
    others = near_duplicates(rows.select(F.col("_document").alias("doc_id"), "text")).where("doc_id <> component_id")
    left_out = others.select(F.col("doc_id").alias("_document")).distinct()
    return rows.join(left_out, "_document", "left_anti").select(*docs.columns)
