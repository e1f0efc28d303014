"""A trie of conversations: which openings they share, and what storing each opening once would save.

Conversations are compared turn by turn. Sorted by their turns' digests,
those with a common opening are neighbours, and two neighbours share as many
turns as their longest common prefix (LCP) tells. Within a range of the sorted
sequences, neighbours are united in descending order of their LCP: every union
creates a branching node, or adds a branch to one of the same depth. Nodes that
reach over the border of a range come out in parts, which are then added up.

All figures of a node are sums over the run of sequences below it, so a node's
parts can be added, whatever the number of conversations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.batches import whole_groups
from tidemark.session import stored

#: Sequences in one range; a range is held in memory by one task.
RANGE_SEQUENCES = 50_000
#: Characters of member ids that are written as one row.
MEMBER_CHARACTERS = 1 << 20
#: Bytes of a turn's digest.
DIGEST = 16
NO_MEMBERS = hashlib.sha256(b"").hexdigest()
SEQUENCE = "key binary, words array<int>, conv_id bigint, n_convs bigint"
NODE = (
    "node binary, parent binary, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, "
    "n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string"
)


def turn_sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: (conv_id, key, words), its turns' digests in a row and their numbers of words."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    rows = turns.select("conv_id", F.struct("turn", digest.alias("digest"), words.alias("words")).alias("said"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    said = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    return said.select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        F.unhex(F.array_join("said.digest", "")).alias("key"),
        F.col("said.words").cast("array<int>").alias("words"),
    )


def _gather_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by (key, conv_id): runs of equal sequences, with their members' ids as text."""
    schema = pa.schema(
        [("key", pa.binary()), ("words", pa.list_(pa.int32())), ("conv_id", pa.int64()), ("n_convs", pa.int64()), ("ids", pa.string())]
    )
    run: dict | None = None
    ids: list[str] = []
    size = 0

    def done() -> dict:
        return {**run, "n_convs": len(ids), "ids": ",".join(ids)}

    for batch in batches:
        found = []
        for key, words, conv_id in zip(*(batch.column(name).to_pylist() for name in ("key", "words", "conv_id"))):
            if run is None or run["key"] != key or size > MEMBER_CHARACTERS:
                if run is not None:
                    found.append(done())
                run, ids, size = {"key": key, "words": words, "conv_id": conv_id}, [], 0
            ids.append(str(conv_id))
            size += len(ids[-1]) + 1
        if found:
            yield pa.RecordBatch.from_pylist(found, schema)
    if run is not None:
        yield pa.RecordBatch.from_pylist([done()], schema)


def _digest_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the runs of each sequence, sorted by their first member: one row per distinct sequence."""
    schema = pa.schema(
        [("key", pa.binary()), ("words", pa.list_(pa.int32())), ("conv_id", pa.int64()), ("n_convs", pa.int64()), ("ends", pa.string())]
    )
    run: dict | None = None
    digest = hashlib.sha256()
    for batch in batches:
        found = []
        for row in batch.to_pylist():
            ids = row.pop("ids").encode()
            if run is not None and run["key"] == row["key"]:
                run["n_convs"] += row["n_convs"]
                digest.update(b"," + ids)
                continue
            if run is not None:
                found.append({**run, "ends": digest.hexdigest()})
            run, digest = row, hashlib.sha256(ids)
        if found:
            yield pa.RecordBatch.from_pylist(found, schema)
    if run is not None:
        yield pa.RecordBatch.from_pylist([{**run, "ends": digest.hexdigest()}], schema)


def distinct_sequences(sequences: DataFrame) -> DataFrame:
    """(key, words, conv_id, n_convs, ends): each distinct sequence with its smallest member and their number.

    ``ends`` is the SHA-256 of the members' ids in order. Members are spread
    over tasks by their ids; a very common sequence reaches the task that
    hashes its ids as a few long texts.
    """
    runs = (
        sequences.repartitionByRange("key", "conv_id")
        .sortWithinPartitions("key", "conv_id")
        .mapInArrow(_gather_members, f"{SEQUENCE}, ids string")
    )
    return (
        runs.repartition("key").sortWithinPartitions("key", "conv_id").mapInArrow(_digest_members, f"{SEQUENCE}, ends string")
    )


def common_turns(turns: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many turns each sequence shares with the one before it; 0 for the first."""
    shared = np.zeros(len(sizes), np.int64)
    at = np.flatnonzero(np.minimum(sizes[1:], sizes[:-1]) > 0) + 1
    depth = 0
    while len(at):
        at = at[turns[starts[at] + depth] == turns[starts[at - 1] + depth]]
        depth += 1
        shared[at] = depth
        at = at[np.minimum(sizes[at], sizes[at - 1]) > depth]
    return shared


class Forest:
    """The trie of a run of sorted, distinct sequences, without the nodes that have one branch.

    Node i is sequence i itself for the first nodes; later ones are made by
    unions. ``first`` and ``last`` are the ends of the run below a node, and
    ``branches`` counts the unions at it.
    """

    def __init__(self, sizes: list[int], shared: list[int], ids: list[int]):
        count = len(sizes)
        self.depth, self.least = list(sizes), list(ids)
        self.first, self.last = list(range(count)), list(range(count))
        self.parent, self.branches = [-1] * count, [0] * count
        # A component is a run of neighbours, so either end leads to its top node.
        starting, ending = list(range(count)), list(range(count))
        for i in sorted(range(1, count), key=lambda i: -shared[i]):
            left, right = ending[i - 1], starting[i]
            if self.depth[left] == shared[i]:
                top = left
            else:
                top = self._add(shared[i], left)
            self.parent[right] = top
            self.branches[top] += 1
            self.last[top] = self.last[right]
            self.least[top] = min(self.least[top], self.least[right])
            starting[self.first[top]] = ending[self.last[top]] = top

    def _add(self, depth: int, child: int) -> int:
        self.depth.append(depth)
        self.least.append(self.least[child])
        self.first.append(self.first[child])
        self.last.append(self.last[child])
        self.parent.append(-1)
        self.branches.append(0)
        self.parent[child] = len(self.depth) - 1
        return len(self.depth) - 1


def path_digests(turns: np.ndarray, depth: int) -> np.ndarray:
    """A digest of the first 0, 1, ... ``depth`` turns of a sequence."""
    found = [b"\0" * DIGEST]
    for turn in turns[:depth]:
        found.append(hashlib.blake2b(found[-1] + turn.tobytes(), digest_size=DIGEST).digest())
    return np.array(found, object)


def range_nodes(table: pa.Table) -> pa.RecordBatch:
    """The nodes above one range's sequences, every depth a node of its own.

    The range comes with its neighbours on both sides, as rows without
    conversations. Nodes that hold a neighbour too are parts: ``node`` names
    them over all ranges, and ``parent`` names a parent that is a part.
    """
    keys = table.column("key").combine_chunks().cast(pa.large_binary())
    offsets = np.frombuffer(keys.buffers()[1], np.int64)[keys.offset : keys.offset + len(keys) + 1] // DIGEST
    turns = np.frombuffer(keys.buffers()[2] or b"", f"V{DIGEST}", count=int(offsets[-1]))
    starts, sizes = offsets[:-1], np.diff(offsets)
    counts = table.column("n_convs").to_numpy()
    words = np.concatenate([pa.concat_arrays(table.column("words").chunks).flatten().to_numpy(), [0]]).astype(np.int64)
    total = np.concatenate([[0], np.cumsum(words)])
    word_start = np.cumsum(sizes) - sizes

    def words_before(sequence: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """Words in the first ``depth`` turns of a sequence."""
        return total[word_start[sequence] + depth] - total[word_start[sequence]]

    shared = common_turns(turns, starts, sizes)
    real = np.flatnonzero(counts)
    low, high = int(real[0]), int(real[-1])
    # Nodes down to these depths reach over the range's lower and upper border.
    left = int(shared[low]) if low else -1
    right = int(shared[high + 1]) if high + 1 < len(counts) else -1

    forest = Forest(sizes[real].tolist(), shared[real].tolist(), table.column("conv_id").to_numpy()[real].tolist())
    depth, parent, least = np.array(forest.depth), np.array(forest.parent), np.array(forest.least)
    first, last = np.array(forest.first) + low, np.array(forest.last) + low
    above = np.where(parent < 0, -1, depth[parent])
    # A node stands for all depths below its parent's.
    node = np.repeat(np.arange(len(depth)), depth - above)
    at = np.arange(len(node)) - np.repeat(np.cumsum(depth - above) - depth - 1, depth - above)
    begin, end = first[node], last[node]

    def reaches_over(begin: np.ndarray, end: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (begin == low) & (at <= left), (end == high) & (at <= right)

    def below(values: np.ndarray) -> np.ndarray:
        """Sums of a value over the sequences below each node."""
        sums = np.concatenate([[0], np.cumsum(values)])
        return sums[end + 1] - sums[begin]

    every = np.arange(len(sizes))
    full = words_before(every, sizes)
    new = full - words_before(every, shared)
    before, after = reaches_over(begin, end, at)
    earlier = np.maximum(at - 1, 0)
    n_convs = below(counts)
    spoken = below(counts * full) - n_convs * words_before(begin, earlier)
    # Each distinct turn below the node counts once; a node's first sequence brings the whole path from the node on.
    distinct = below(new) + np.where(before, 0, words_before(begin, shared[begin]) - words_before(begin, earlier))
    extended = np.zeros(len(sizes), bool)
    extended[:-1] = shared[1:] == sizes[:-1]
    own_branch = np.where(before, left == at, sizes[begin] > at)
    children = np.where(at == depth[node], np.array(forest.branches)[node], 0) + own_branch

    upper = np.where(at - 1 > above[node], node, parent[node])
    upper_before, upper_after = reaches_over(first[upper], last[upper], at - 1)
    upper_open = (upper_before | upper_after) & (at > 0)
    lower_path = path_digests(turns[starts[low] : starts[low] + sizes[low]], left)
    higher_path = path_digests(turns[starts[high] : starts[high] + sizes[high]], right)

    def names(before: np.ndarray, after: np.ndarray, at: np.ndarray) -> pa.Array:
        found = np.full(len(at), None, object)
        found[after] = higher_path[at[after]]
        found[before] = lower_path[at[before]]
        return pa.array(found, pa.binary())

    ends = table.column("ends").to_numpy(zero_copy_only=False)[begin]
    ends[sizes[begin] != at] = None
    columns = {
        "node": names(before, after, at),
        "parent": names(upper_before & upper_open, upper_after & upper_open, at - 1),
        "conv_id": pa.array(least[node]),
        "depth": pa.array(at),
        "parent_conv_id": pa.array(least[upper], mask=(at == 0) | upper_open),
        "n_convs": pa.array(n_convs),
        "n_children": pa.array(children.astype(np.int64)),
        "n_leaves": pa.array(below(~extended & (counts > 0))),
        "saved_tokens": pa.array(spoken - distinct),
        "ends_sha256": pa.array(ends, pa.string()),
    }
    return pa.record_batch(list(columns.values()), list(columns))


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in whole_groups(batches, "part", None, 1):
        parts = table.column("part").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), len(parts)]
        for start, end in zip(cuts, cuts[1:]):
            yield range_nodes(table.slice(start, end - start).combine_chunks())


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening (the first d turns) of conversations, the empty one included.

    ``turns`` holds (conv_id, turn, role, text). Turns are ordered by ``turn``,
    null first; equal ones by a digest of role and text. Null roles and texts
    are empty, rows without conv_id are left out, and a repeated row is a turn
    of its own. ``conversations`` may name further conversations (conv_id) that
    have no turn. Without conversations there is no node.

    Returns conv_id (the smallest member), depth, parent_conv_id, n_convs,
    n_children, n_leaves (nodes below it that no conversation goes beyond),
    saved_tokens (words that need not be stored again if every node below is
    stored once) and ends_sha256 (of the ids of the members that end here,
    ascending, joined by commas). The turns of one conversation are gathered in
    one task, 40 bytes each.
    """
    sequences = stored(distinct_sequences(stored(turn_sequences(turns, conversations), "turn-sequences")), "sequences")
    ranges = sequences.count() // RANGE_SEQUENCES + 1
    placed = sequences.repartitionByRange(ranges, "key").sortWithinPartitions("key")
    placed = stored(placed.withColumn("part", F.spark_partition_id()), "sequence-ranges")

    one = F.struct("key", "words")
    borders = placed.groupBy("part").agg(F.min(one).alias("low"), F.max(one).alias("high"))
    by_part = Window.orderBy("part")  # one row per range
    beside = borders.select("part", F.array(F.lag("high").over(by_part), F.lead("low").over(by_part)).alias("beside"))
    none = F.lit(0).cast("bigint")
    guests = (
        beside.select("part", F.explode("beside").alias("next"))
        .where("next is not null")
        .select("part", "next.*", none.alias("conv_id"), none.alias("n_convs"))
    )
    rows = placed.unionByName(guests, allowMissingColumns=True).select("part", "key", "words", "conv_id", "n_convs", "ends")
    dealt = rows.repartition(ranges, "part").sortWithinPartitions("part", "key")
    nodes = stored(dealt.mapInArrow(_build, NODE), "trie-nodes")

    sums = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    merged = nodes.where("node is not null").groupBy("node", "depth").agg(
        F.max("parent").alias("parent"),
        F.min("conv_id").alias("conv_id"),
        *(F.sum(name).alias(name) for name in sums),
        F.max("ends_sha256").alias("ends_sha256"),
    )
    names = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    inside = nodes.where("node is null")
    below_parts = inside.where("parent is not null").drop("node", "parent_conv_id").unionByName(merged.where("depth > 0").drop("node"))
    columns = ["conv_id", "depth", "parent_conv_id", *sums, F.coalesce("ends_sha256", F.lit(NO_MEMBERS)).alias("ends_sha256")]
    return (
        inside.where("parent is null")
        .select(*columns)
        .unionByName(below_parts.join(names, "parent").select(*columns))
        .unionByName(merged.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("bigint")).select(*columns))
    )
