"""Suffix sorting by induction, with common prefixes carried along.

Only suffixes that start a rise after a fall (the leftmost S-type ones) are
sorted outright. One scan in ascending order then places the suffixes that
are larger than their successor, and one in descending order the rest: a
suffix goes to the queue of its first byte when its successor is scanned, so
every queue fills in sorted order. An entry takes along the length of the
prefix it shares with the entry before it, which is one more than the least
such length scanned between their successors. Queues move to disk when they
hold more than fits in memory.

Prefixes only matter up to ``limit`` bytes: suffixes that agree for so long
stand together in any order.
"""

from __future__ import annotations

import os
import tempfile
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np

from tidemark.llm.rolling import StretchHashes

#: Bytes of queued entries held in memory before queues move to disk.
QUEUE_BYTES = 256 << 20
#: Ends every stretch of a joined text; UTF-8 never holds it, one up from its own values included.
BORDER = 255
Entries = tuple[np.ndarray, np.ndarray]


class Queues:
    """A first-in, first-out queue of (position, shared prefix) entries for each byte value.

    Older entries spill to an unnamed file in the executor's own spill folder,
    as Spark's sorters do; it vanishes with the task that opened it.
    """

    def __init__(self, limit: int = QUEUE_BYTES):
        self.limit, self.held = limit, 0
        self.parts: dict[int, list[Entries | tuple[int, int]]] = defaultdict(list)
        self.file = None

    def put(self, byte: int, positions: np.ndarray, shared: np.ndarray) -> None:
        self.parts[byte].append((positions, shared))
        self.held += positions.nbytes + shared.nbytes
        if self.held > self.limit:
            self._spill()

    def _spill(self) -> None:
        if self.file is None:
            folder = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0]
            self.file = tempfile.TemporaryFile(dir=folder if os.path.isdir(folder) else None)
        self.file.seek(0, os.SEEK_END)
        for parts in self.parts.values():
            for i, part in enumerate(parts):
                if isinstance(part[0], np.ndarray):
                    parts[i] = (self.file.tell(), len(part[0]))
                    self.file.write(part[0].astype(np.int64).tobytes())
                    self.file.write(part[1].astype(np.int16).tobytes())
        self.held = 0

    def take(self, byte: int) -> Entries | None:
        """All entries queued for ``byte`` so far."""
        parts = []
        for part in self.parts.pop(byte, []):
            if isinstance(part[0], np.ndarray):
                self.held -= part[0].nbytes + part[1].nbytes
            else:
                start, count = part
                self.file.seek(start)
                data = self.file.read(count * 10)
                part = np.frombuffer(data, np.int64, count), np.frombuffer(data, np.int16, count, count * 8)
            parts.append(part)
        return (np.concatenate([p for p, _ in parts]), np.concatenate([s for _, s in parts])) if parts else None


class Induction:
    """One scan: queues the predecessors of scanned suffixes by their first byte."""

    def __init__(self, text: np.ndarray, limit: int):
        self.text, self.limit, self.queues = text, limit, Queues()
        #: The least prefix shared by neighbours scanned since each byte's last entry; -1 before its first.
        self.since = np.full(256, -1, np.int16)

    def scan(self, entries: Entries, follows: Callable[[np.ndarray], np.ndarray]) -> None:
        """Scan sorted entries; ``follows`` tells by first byte which predecessors this scan places."""
        positions, shared = entries
        before = positions - 1
        byte = self.text[before]
        at = np.flatnonzero(follows(byte) & (positions > 0))
        least = np.minimum.accumulate(shared)
        if len(at):
            at = at[np.argsort(byte[at], kind="stable")]
            chosen = byte[at]
            first = np.ones(len(at), bool)
            first[1:] = chosen[1:] != chosen[:-1]
            starts = np.flatnonzero(first)
            ends = np.append(starts[1:], len(at))
            padded = np.append(shared, np.int16(self.limit))
            prefix = np.empty(len(at), np.int16)
            prefix[1:] = np.minimum.reduceat(padded, at + 1)[:-1]
            prefix[starts] = np.minimum(self.since[chosen[starts]], least[at[starts]])
            prefix = np.minimum(prefix + 1, self.limit).astype(np.int16)
            for start, end in zip(starts.tolist(), ends.tolist()):
                self.queues.put(int(chosen[start]), before[at[start:end]], prefix[start:end])
        self.since = np.minimum(self.since, least[-1])
        if len(at):
            rest = np.minimum.accumulate(padded[::-1])[::-1]
            self.since[chosen[starts]] = rest[at[ends - 1] + 1]


def _shared_prefix(text: np.ndarray, a: int, b: int, limit: int) -> int:
    size = min(limit, len(text) - max(a, b))
    apart = np.flatnonzero(text[a : a + size] != text[b : b + size])
    return int(apart[0]) if len(apart) else size


def _order_within(group: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The order by group, then word; two sorts on single numbers are faster than one on pairs."""
    order = np.argsort(word)
    rank = np.empty(len(word), np.int64)
    rank[order] = np.cumsum(np.append(0, word[order][1:] != word[order][:-1]))
    return np.argsort((group - group[0]) * (rank[order[-1]] + 1) + rank)


def _sort_outright(text: np.ndarray, positions: np.ndarray, limit: int) -> Entries:
    """Sort suffixes by words of eight bytes, going on to the next word only where they tie.

    Suffixes that tie to the limit are told by a hash of so many bytes, and
    need no further words once they are among themselves.
    """
    padded = np.concatenate([text, np.zeros(limit + 8, np.uint8)])
    words = np.lib.stride_tricks.sliding_window_view(padded, 8)
    bounds = np.array([1 << (8 * k) for k in range(1, 8)], np.uint64)
    whole = StretchHashes(padded).of(positions, positions + limit)
    positions = positions.copy()
    shared = np.full(len(positions), limit, np.int16)
    shared[:1] = 0
    group = np.zeros(len(positions), np.int64)
    tied = np.arange(len(positions))
    for depth in range(0, limit, 8):
        word = np.ascontiguousarray(words[positions[tied] + depth]).view(">u8").ravel().astype(np.uint64)
        order = _order_within(group[tied], word)
        positions[tied], whole[tied], word = positions[tied][order], whole[tied][order], word[order]
        apart = np.zeros(len(tied), bool)
        apart[1:] = (group[tied][1:] == group[tied][:-1]) & (word[1:] != word[:-1])
        where = np.flatnonzero(apart)
        shared[tied[where]] = np.minimum(
            limit, depth + 7 - np.searchsorted(bounds, word[where] ^ word[where - 1], side="right")
        )
        group = np.cumsum(shared < limit) - 1
        differs = np.zeros(len(group), bool)
        differs[1:] = (group[1:] == group[:-1]) & (whole[1:] != whole[:-1])
        tied = np.flatnonzero(np.maximum.reduceat(differs, np.flatnonzero(np.append(True, np.diff(group))))[group])
        if not len(tied):
            break
    return positions, shared


def _rises(text: np.ndarray) -> np.ndarray:
    """Places where a rise starts after a fall; equal bytes rise or fall as the first other one after them does."""
    changes = np.flatnonzero(text[1:] != text[:-1])
    up = np.append(text[changes + 1] > text[changes], True)
    return changes[np.flatnonzero(up[1:] & ~up[:-1])] + 1


def sorted_suffixes(text: np.ndarray, limit: int) -> Iterator[Entries]:
    """All suffixes of ``text`` but the last in order, by first byte: (positions, prefix shared with the one before).

    ``text`` is bytes from 1 on with a single 0 at its end. Shared prefixes
    are counted up to ``limit``.
    """
    seeds, seed_shared = _sort_outright(text, _rises(text), limit)
    seed_borders = np.searchsorted(text[seeds], np.arange(257))

    up = Induction(text, limit)
    falling: dict[int, Entries] = {}
    for byte in range(256):
        parts = []
        while (entries := up.queues.take(byte)) is not None:
            parts.append(entries)
            up.scan(entries, lambda b: b >= byte)
        if parts:
            falling[byte] = np.concatenate([p for p, _ in parts]), np.concatenate([s for _, s in parts])
        low, high = seed_borders[byte], seed_borders[byte + 1]
        if low < high:
            shared = seed_shared[low:high].copy()
            shared[0] = _shared_prefix(text, falling[byte][0][-1], seeds[low], limit) if parts else 0
            up.scan((seeds[low:high], shared), lambda b: b > byte)

    down = Induction(text, limit)
    result: list[Entries] = []
    for byte in range(255, 0, -1):
        parts = []
        while (entries := down.queues.take(byte)) is not None:
            parts.append(entries)
            down.scan(entries, lambda b: b <= byte)
        positions = np.concatenate([p for p, _ in parts])[::-1] if parts else np.zeros(0, np.int64)
        shared = np.concatenate([s for _, s in parts])[::-1] if parts else np.zeros(0, np.int16)
        shared = np.append(np.int16(0), shared[:-1]) if parts else shared
        if byte in falling:
            below, below_shared = falling.pop(byte)
            border = _shared_prefix(text, below[-1], positions[0], limit) if parts else 0
            shared[:1] = border
            down.scan((below[::-1], np.append(np.int16(border), below_shared[:0:-1])), lambda b: b < byte)
            positions, shared = np.concatenate([below, positions]), np.concatenate([below_shared, shared])
        if len(positions):
            result.append((positions, shared))
    yield from reversed(result)


def repeated_windows(stretches: list[bytes], document: np.ndarray, start: np.ndarray, window: int) -> Entries:
    """Windows of the stretches that also start earlier: (number of the stretch, offset in it).

    Earlier is a smaller ``document``, or the same one at a smaller place,
    ``start`` being each stretch's place in its document. Places covered by
    more than one stretch are no repeats of themselves.
    """
    border = bytes([BORDER - 1])  # the text is shifted up by one
    text = np.frombuffer(border.join(stretches) + border + b"\xff", np.uint8) + np.uint8(1)
    sizes = np.fromiter(map(len, stretches), np.int64, len(stretches))
    begins = np.cumsum(sizes + 1) - sizes - 1
    found_stretch, found_offset = [], []
    for positions, shared in sorted_suffixes(text, window):
        group = np.cumsum(shared < window)
        alike = group[1:] == group[:-1]
        some = np.append(alike, False) | np.append(False, alike)
        positions, group = positions[some], group[some]
        owner = np.searchsorted(begins, positions, side="right") - 1
        offset = positions - begins[owner]
        whole = offset + window <= sizes[owner]
        owner, offset, group = owner[whole], offset[whole], group[whole]
        where = start[owner] + offset
        order = np.lexsort((where, document[owner], group))
        owner, offset, group, where = owner[order], offset[order], group[order], where[order]
        leads = np.ones(len(group), bool)
        leads[1:] = group[1:] != group[:-1]
        lead = np.maximum.accumulate(np.where(leads, np.arange(len(group)), 0))
        again = (document[owner] != document[owner[lead]]) | (where != where[lead])
        found_stretch.append(owner[again])
        found_offset.append(offset[again])
    return np.concatenate(found_stretch), np.concatenate(found_offset)
