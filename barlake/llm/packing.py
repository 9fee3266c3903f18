"""Packs tokenised documents into windows of fixed length with next to no padding.

Each task packs the documents that it reads, so no token ids move between tasks.  Only the
number of pieces of each length matters for a good packing: for each window the plan
picks the multiset of remaining lengths whose sum comes closest to the capacity (minimum
bin slack), found by subset sums on a bitset, and repeats it as long as the counts last.
Each piece then gets its place from its length and its rank among pieces of that length.
What doesn't fill a window waits for the next documents.
"""

from __future__ import annotations

import zlib
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from barlake.llm.tokens import text_encoder
from barlake.llm.words import text_slices

WINDOW = 2048
END_ID = 1
RANK_BITS = 40
# Text bytes that are encoded and packed at once.
ENCODED_BYTES = 3 << 20
# A sequence's number has that of its task above these bits.
TASK_BITS = 36

PACKED = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint"
)


class Placement(NamedTuple):
    """Pieces ``low`` to ``high`` (exclusive) among those of one ``size`` give ``length`` tokens
    from ``start`` to one window each, the first to ``sequence``, at ``offset``."""

    size: int
    low: int
    high: int
    start: int
    length: int
    sequence: int
    offset: int


def fullest(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How often to take each length so that the sum is as near below ``capacity`` as can be.

    The longest remaining piece is always taken, so none is left over for the end.
    """
    mask = (1 << (capacity + 1)) - 1
    longest = max(counts)
    reachable = 1 << longest
    steps = []
    for length in sorted(counts, reverse=True):
        left = min(counts[length] - (length == longest), (capacity - longest) // length)
        times = 1
        while left > 0 and not reachable >> capacity & 1:
            times = min(times, left)
            steps.append((length, times, reachable))
            reachable |= reachable << (length * times) & mask
            left -= times
            times *= 2
        if reachable >> capacity & 1:
            break
    total = reachable.bit_length() - 1
    taken = {longest: 1}
    for length, times, before in reversed(steps):
        if not before >> total & 1:
            taken[length] = taken.get(length, 0) + times
            total -= length * times
    return taken


class WindowPlan:
    """Plans windows for ``counts`` pieces per length, each at most ``capacity`` long.

    Where no remaining lengths fill a window exactly, the gap is filled by cutting one
    more piece.  Fewer tokens than a window holds are left at the end.  If the plan is the
    ``last``, they are cut into powers of two, which need no padding; else they are placed
    nowhere.
    """

    def __init__(self, counts: dict[int, int], capacity: int, last: bool = True):
        self.capacity = capacity
        self.counts = {length: n for length, n in counts.items() if n}
        # Runs of equal pieces: (original size, low, high, start within the piece).
        self.runs = {length: [(length, 0, n, 0)] for length, n in self.counts.items()}
        self.placements: list[Placement] = []
        self.sequences = 0
        while self.counts and self._fill_windows(last):
            pass

    def _draw(self, length: int, n: int) -> list[tuple[int, int, int, int]]:
        runs, drawn = self.runs[length], []
        self.counts[length] -= n
        while n:
            size, low, high, start = runs.pop()
            if high - low > n:
                runs.append((size, low + n, high, start))
                high = low + n
            drawn.append((size, low, high, start))
            n -= high - low
        if not self.counts[length]:
            del self.counts[length], self.runs[length]
        return drawn

    def _return(self, length: int, runs: list[tuple[int, int, int, int]]) -> None:
        self.runs.setdefault(length, []).extend(runs)
        self.counts[length] = self.counts.get(length, 0) + sum(high - low for _, low, high, _ in runs)

    def _place(self, runs, length: int, sequence: int, offset: int) -> None:
        for size, low, high, start in runs:
            self.placements.append(Placement(size, low, high, start, length, sequence, offset))
            sequence += high - low

    def _fill_windows(self, last: bool) -> bool:
        taken = fullest(self.counts, self.capacity)
        filled = sum(length * times for length, times in taken.items())
        gap = self.capacity - filled
        left = {length: n - taken.get(length, 0) for length, n in self.counts.items()}
        cut = max(left, key=lambda length: (left[length], length)) if gap else None
        if gap and not left[cut]:
            if last:
                self._fill_last(taken, filled)
            return last
        uses = taken | ({cut: taken.get(cut, 0) + 1} if gap else {})
        windows = min(self.counts[length] // times for length, times in uses.items())
        offset = 0
        for length, times in taken.items():
            for _ in range(times):
                self._place(self._draw(length, windows), length, self.sequences, offset)
                offset += length
        if gap:
            runs = self._draw(cut, windows)
            self._place(runs, gap, self.sequences, offset)
            self._return(cut - gap, [(size, low, high, start + gap) for size, low, high, start in runs])
        self.sequences += windows
        return True

    def _fill_last(self, taken: dict[int, int], filled: int) -> None:
        room = 1 << (filled.bit_length() - 1)
        offset = 0
        for length, times in taken.items():
            for _ in range(times):
                [(size, low, high, start)] = self._draw(length, 1)
                end = start + length
                while start < end:
                    part = min(end - start, room - offset)
                    self._place([(size, low, high, start)], part, self.sequences, offset)
                    start, offset, filled = start + part, offset + part, filled - part
                    if offset == room:
                        self.sequences += 1
                        offset, room = 0, 1 << max(filled.bit_length() - 1, 0)


class Pieces(NamedTuple):
    """Pieces of documents; piece i has ``ids[bounds[i]:bounds[i + 1]]``."""

    doc: pa.Array
    start: np.ndarray
    doc_tokens: np.ndarray
    ids: np.ndarray
    bounds: np.ndarray

    @property
    def length(self) -> np.ndarray:
        return np.diff(self.bounds)

    def take(self, row: np.ndarray, skip: np.ndarray, length: np.ndarray) -> Pieces:
        """For each ``row``, the part of ``length`` ids after the first ``skip``."""
        bounds = np.concatenate(([0], np.cumsum(length)))
        at = np.arange(bounds[-1]) + np.repeat(self.bounds[row] + skip - bounds[:-1], length)
        return Pieces(self.doc.take(pa.array(row)), self.start[row] + skip, self.doc_tokens[row], self.ids[at], bounds)


def cut_documents(doc: pa.Array, ids: np.ndarray, bounds: np.ndarray, window: int, end_id: int) -> Pieces:
    """Token ids of documents with ``end_id`` after each, cut every ``window`` tokens."""
    n = len(doc)
    ids = np.insert(ids, bounds[1:], end_id)
    bounds = bounds + np.arange(n + 1)
    tokens = np.diff(bounds)
    pieces = -(-tokens // window)
    row = np.repeat(np.arange(n), pieces)
    start = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * window
    return Pieces(doc.take(pa.array(row)), start, tokens[row], ids, np.append(bounds[row] + start, bounds[-1]))


def join_pieces(a: Pieces, b: Pieces) -> Pieces:
    doc = pa.concat_arrays([a.doc, b.doc])
    start, tokens, ids = (np.concatenate(pair) for pair in ((a.start, b.start), (a.doc_tokens, b.doc_tokens), (a.ids, b.ids)))
    return Pieces(doc, start, tokens, ids, np.concatenate((a.bounds, b.bounds[1:] + a.bounds[-1])))


def rank_by_length(length: np.ndarray) -> np.ndarray:
    """Number of each piece among those of its length."""
    order = np.argsort(length, kind="stable")
    ordered = length[order]
    rank = np.empty(len(length), np.int64)
    rank[order] = np.arange(len(length)) - np.searchsorted(ordered, ordered)
    return rank


def place_pieces(pieces: Pieces, window: int, last: bool) -> tuple[Pieces, np.ndarray, np.ndarray, int, Pieces]:
    """Placed pieces with their sequences and offsets, the number of sequences, and what is left."""
    length, rank = pieces.length, rank_by_length(pieces.length)
    sizes, counts = np.unique(length, return_counts=True)
    plan = WindowPlan(dict(zip(sizes.tolist(), counts.tolist(), strict=True)), window, last)
    # What the plan doesn't place becomes a part of its own, in no sequence.
    rest = [
        Placement(size, low, high, start, left, -1, 0)
        for left, runs in plan.runs.items()
        for size, low, high, start in runs
    ]
    table = np.array([*plan.placements, *rest], np.int64).reshape(-1, len(Placement._fields))
    most = int(sizes.max(initial=0)) + 1

    def key(size, start, rank):
        return (size * most + start << RANK_BITS) + rank

    keys = key(table[:, 0], table[:, 3], table[:, 1])
    order = np.argsort(keys)
    table, keys = table[order], keys[order]
    rows, found = [], []
    row, start = np.arange(len(length)), np.zeros(len(length), np.int64)
    while len(row):
        at = np.searchsorted(keys, key(length[row], start, rank[row]), side="right") - 1
        rows.append(row)
        found.append(at)
        start = start + table[at, 4]
        more = start < length[row]
        row, start = row[more], start[more]
    row, at = np.concatenate([*rows, []]).astype(np.int64), np.concatenate([*found, []]).astype(np.int64)
    left = table[at, 5] < 0
    sequence = table[at, 5] + rank[row] - table[at, 1]
    parts = [pieces.take(row[which], table[at[which], 3], table[at[which], 4]) for which in (~left, left)]
    return parts[0], sequence[~left], table[at[~left], 6], plan.sequences, parts[1]


def pack_documents(
    docs: DataFrame, definition: str, window: int = WINDOW, end_id: int = END_ID, with_ids: bool = True
) -> DataFrame:
    """Pieces of all documents with their place in sequences of at most ``window`` tokens.

    ``definition`` is the content of a tokenizer file.  Each document's ids are followed
    by ``end_id``; a null or empty text is that id alone.  A row holds the piece's ``ids``
    (unless ``with_ids`` is false) and their CRC-32 (as little-endian unsigned 32-bit
    numbers), its ``start`` in the document, and its ``sequence_id`` and ``offset`` there.
    Sequences are full but for the last few of each task, whose lengths are powers of two.
    Repeated rows are packed each time, rows without ``doc_id`` keep the null, and an empty
    table gives no rows.
    """

    def pack(batches):
        first = TaskContext.get().partitionId() << TASK_BITS
        none = np.empty(0, np.int64)
        held = Pieces(pa.array([], pa.int64()), none, none, np.empty(0, np.int32), np.zeros(1, np.int64))

        def placed(pieces, last):
            nonlocal first, held
            found, sequence, offset, sequences, held = place_pieces(pieces, window, last)
            raw = found.ids.astype("<u4", copy=False)
            checksums = [zlib.crc32(raw[a:b]) for a, b in pairwise(found.bounds.tolist())]
            numbers = (found.start, found.length, np.array(checksums, np.int64), found.doc_tokens, sequence + first, offset)
            columns = [found.doc, *map(pa.array, numbers)]
            if with_ids:
                columns.append(pa.ListArray.from_arrays(pa.array(found.bounds.astype(np.int32)), pa.array(found.ids)))
            first += sequences
            return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in schema.split(", ")])

        for batch, texts in text_slices(batches, max_bytes=ENCODED_BYTES):
            ids, bounds = text_encoder(definition).encode(texts)
            pieces = cut_documents(batch.column("doc_id").cast(pa.int64()), ids, bounds, window, end_id)
            yield placed(join_pieces(held, pieces), last=False)
        yield placed(held, last=True)

    schema = PACKED + (", ids array<int>" if with_ids else "")
    return docs.select("doc_id", "text").mapInArrow(pack, schema)
