"""Spelling variants: rare words one edit away from a much more common one.

Two words one edit apart agree outside one third of their letters. Each word is
filed under its letters without the first, the second or the last third, so
that near words meet. Every list of words filed together is sorted and scanned
for each word in turn: the rows of the edit distance table are those of the
last word scanned as far as both begin alike, and words that begin with letters
more than one edit away are passed over at once. Only the three middle columns
of a row can be within one edit.

Tasks scan many lists at a time, every word of a batch taking a step together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import whole_groups
from tidemark.session import stored

LETTERS = "[A-Za-zÀ-ÿ]"
MIN_LETTERS = 7
MIN_COUNT = 2
#: A form is at least so many times as common as its variant.
RATIO = 10
#: Filed words that a task scans together.
BATCH_ROWS = 1 << 17
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
FAR = 2


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n) of all words of ``MIN_LETTERS`` letters that occur ``MIN_COUNT`` times; only A-Z are lower-cased."""
    runs = F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{MIN_LETTERS},}}"), F.lit(0))
    words = docs.select(F.explode(runs).alias("word")).select(F.translate("word", _UPPER, _UPPER.lower()).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= MIN_COUNT)


def _filed(length: Column, longer: int) -> list[Column]:
    """The three lists for pairs whose longer word has ``length + longer`` letters."""
    size = length + longer
    cuts = [F.lit(0), F.floor(size / 3), F.floor(size * 2 / 3), size]
    lists = []
    for third in range(3):
        start = F.substring(F.col("word"), F.lit(1), cuts[third].cast("int"))
        end = F.right("word", (size - cuts[third + 1]).cast("int"))
        key = F.xxhash64(size.cast("int"), F.lit(third), start, end)
        lists.append(F.struct(key.alias("key"), size.cast("int").alias("size"), F.lit(third).alias("third")))
    return lists


def shared_starts(letters: np.ndarray, starts: np.ndarray, sizes: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """With how many equal letters the words ``a`` and ``b`` begin."""
    shared = np.zeros(len(a), np.int64)
    at = np.arange(len(a))
    depth = 0
    while len(at):
        at = at[np.minimum(sizes[a[at]], sizes[b[at]]) > depth]
        at = at[letters[starts[a[at]] + depth] == letters[starts[b[at]] + depth]]
        depth += 1
        shared[at] = depth
    return shared


def next_lower(values: np.ndarray) -> np.ndarray:
    """The place of the next smaller value after each place, or the length."""
    result = [len(values)] * len(values)
    waiting: list[int] = []
    listed = values.tolist()
    for i, value in enumerate(listed):
        while waiting and listed[waiting[-1]] > value:
            result[waiting.pop()] = i
        waiting.append(i)
    return np.array(result, np.int64)


def one_edit_apart(group: np.ndarray, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Places (a, b), a < b, of words of the same group exactly one edit apart.

    Words are sorted within their groups and distinct there, one byte a letter.
    """
    count = len(words)
    sizes = np.fromiter(map(len, words), np.int64, count)
    letters = np.frombuffer(b"".join(words) + b"\0\0", np.uint8)
    starts = np.cumsum(sizes) - sizes
    # Letters that a word shares with the one before it; -1 where a group begins.
    shared = np.full(count + 1, -1, np.int64)
    places = np.arange(1, count)
    shared[1:count] = np.where(group[1:] == group[:-1], shared_starts(letters, starts, sizes, places - 1, places), -1)
    lower = next_lower(shared)
    # Row d of word a's table: distances of its first d-1, d and d+1 letters to d letters of the word scanned.
    row_start = starts + np.arange(count)
    rows = np.tile(np.array([1, 0, 1], np.uint8), (len(letters) + count, 1))

    query, other = np.arange(count), np.arange(1, count + 1)
    keep = shared[other] >= 0
    query, other = query[keep], other[keep]
    found_a, found_b = [], []
    while len(query):
        depth = shared[other].copy()
        dead = np.full(len(query), np.iinfo(np.int64).max)
        at = np.flatnonzero(depth < sizes[other])
        while len(at):
            a, b, d = query[at], other[at], depth[at]
            letter = letters[starts[b] + d]
            above = rows[row_start[a] + d]
            row = np.empty_like(above)
            for column in range(3):
                place = d + column - 1  # the letter of a that this column ends with
                inside = (place >= 0) & (place < sizes[a])
                same = inside & (letters[starts[a] + np.clip(place, 0, None)] == letter)
                best = np.where(inside, above[:, column] + ~same, FAR)
                if column < 2:
                    best = np.minimum(best, above[:, column + 1] + 1)
                if column:
                    best = np.where(inside, np.minimum(best, row[:, column - 1] + 1), best)
                row[:, column] = np.minimum(best, FAR)
            depth[at] = d + 1
            far = (row == FAR).all(1)
            dead[at[far]] = d[far] + 1
            # Rows beyond a word's own length are never read again.
            fits = d + 1 <= sizes[a]
            rows[(row_start[a] + d + 1)[fits]] = row[fits]
            done = far | (d + 1 == sizes[b])
            last = np.flatnonzero(done & ~far & (abs(sizes[a] - sizes[b]) <= 1))
            hit = last[row[last, (sizes[a] - sizes[b])[last] + 1] == 1]
            found_a.append(a[hit])
            found_b.append(b[hit])
            at = at[~done & fits]
        # The next word that does not begin with the letters already too far away.
        other = other + 1
        ahead = np.flatnonzero(shared[other] >= dead)
        while len(ahead):
            other[ahead] = lower[other[ahead]]
            ahead = ahead[shared[other[ahead]] >= dead[ahead]]
        keep = shared[other] >= 0
        query, other = query[keep], other[keep]
    if not found_a:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(found_a), np.concatenate(found_b)


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words of lists sorted by (key, word), each pair from one list only and in both directions."""
    for table in whole_groups(batches, "key", None, BATCH_ROWS):
        key = table.column("key").to_numpy()
        alone = np.ones(len(key), bool)
        same = key[1:] == key[:-1]
        alone[1:] &= ~same
        alone[:-1] &= ~same
        table = table.filter(pa.array(~alone)).combine_chunks()
        if not table.num_rows:
            continue
        words = [word.encode("latin-1") for word in table.column("word").to_pylist()]
        a, b = one_edit_apart(table.column("key").to_numpy(), words)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        size, third = table.column("size").to_numpy()[a], table.column("third").to_numpy()[a]
        backwards = np.frombuffer(b"".join(word[::-1] for word in words) + b"\0", np.uint8)
        ends = shared_starts(backwards, np.cumsum(sizes) - sizes, sizes, a, b)
        # A pair may meet in several lists: the first third after which both end alike counts.
        first = (size // 3 < size - ends).astype(int) + (size * 2 // 3 < size - ends)
        keep = (np.maximum(sizes[a], sizes[b]) == size) & (third == first)
        a, b = a[keep], b[keep]
        left, right = np.concatenate([a, b]), np.concatenate([b, a])
        word, n = table.column("word"), table.column("n")
        columns = [word.take(left), word.take(right), n.take(right)]
        yield pa.record_batch([pa.concat_arrays(c.chunks) for c in columns], ["word", "other", "other_n"])


def near_words(words: DataFrame) -> DataFrame:
    """(word, other, other_n) for all words exactly one inserted, deleted or replaced letter apart.

    ``words`` holds distinct (word, n) of Latin-1 letters, ``MIN_LETTERS`` or
    more. A list can only hold words that differ in one third of their letters.
    """
    length = F.length("word")
    lists = F.array(*_filed(length, 0), *_filed(length, 1))
    filed = words.select("word", "n", F.explode(lists).alias("list")).select("list.*", "word", "n")
    return (
        filed.repartition("key")
        .sortWithinPartitions("key", "word")
        .mapInArrow(_pairs, "word string, other string, other_n bigint")
    )


def follow_forms(forms: DataFrame) -> DataFrame:
    """(word, root): the last word reached over the forms (word, form), for words that have one.

    Each round doubles the steps taken; as forms are ``RATIO`` times as common
    as their variants, no way has more than 18 steps.
    """
    ways = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        ahead = ways.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = ways.join(ahead, "root", "left")
        step = stored(joined.select("word", F.coalesce("further", "root").alias("root"), "further"), "forms")
        ways = step.drop("further")
        if step.where("further is not null").isEmpty():
            return ways


def spelling_variants(docs: DataFrame) -> DataFrame:
    """One row per word of whole texts: (word, form, root, n, n_near, form_n).

    Words are runs of the letters A-Z, a-z and À-ÿ, with A-Z lower-cased, that
    have ``MIN_LETTERS`` letters and occur ``MIN_COUNT`` times. ``form`` is the
    most common of the words one edit away (of equals the first in code-point
    order) if it occurs ``RATIO`` times as often, else null; ``root`` is where
    the forms lead in the end. Null and empty texts have no words; the words
    of a repeated row count again.
    """
    words = stored(count_words(docs), "words")
    rows = words.unionByName(near_words(words), allowMissingColumns=True)
    best = F.min(F.when(F.col("other").isNotNull(), F.struct(-F.col("other_n"), "other")))
    known = rows.groupBy("word").agg(F.max("n").alias("n"), F.count("other").alias("n_near"), best.alias("best"))
    form_n = -F.col("best")["col1"]
    has_form = form_n >= RATIO * F.col("n")
    named = stored(
        known.select(
            "word",
            F.when(has_form, F.col("best")["other"]).alias("form"),
            "n",
            "n_near",
            F.when(has_form, form_n).alias("form_n"),
        ),
        "word-forms",
    )
    roots = follow_forms(named.where("form is not null"))
    return named.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
