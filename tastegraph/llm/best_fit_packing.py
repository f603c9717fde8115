"""Packing of tokenised documents into as few training sequences as possible, by linear grouping.

A task packs the documents it meets in blocks of about 16 million tokens, far
more than a sequence holds, so the last sequences of a block cost next to
nothing.  Within a block, long pieces are sorted and put into groups of equal
number, and each counts as the longest of its group.  For so few sizes the
best mix of sequences is found by linear programming.  Real pieces take the
places of their groups, and whatever is left over, short pieces above all,
goes where it fits most tightly.  No shuffle is needed, and the pieces of a
sequence stay next to each other in the output.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegraph.llm.bpe import LibraryCodec, codec

PIECES = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"
#: Tokens of the documents that are packed together: 64 MB of ids.
BLOCK_TOKENS = 16 << 20
#: Groups of long pieces; each sequence layout is made for so many sizes at most.
GROUPS = 64
#: Pieces of at most this share of a sequence are short, and only fill gaps.
SHORT = 1 / 16
#: Largest gap, as a share, that a planned sequence may have; beyond it, its pieces are placed one by one.
GAP = 1 / 200


def fullest_layout(sizes: np.ndarray, worth: np.ndarray, capacity: int) -> np.ndarray:
    """How many of each size to put into one sequence, so that they fit and are worth most together."""
    best, choices = np.zeros(capacity + 1), []
    for size, value in zip(sizes.tolist(), worth.tolist()):
        new, count = best.copy(), np.zeros(capacity + 1, dtype=np.int64)
        for n in range(1, capacity // size + 1 if value > 0 else 0):
            with_n = best[: capacity + 1 - n * size] + n * value
            better = with_n > new[n * size:] + 1e-12
            new[n * size:][better] = with_n[better]
            count[n * size:][better] = n
        best = new
        choices.append(count)
    layout, room = np.zeros(len(sizes), dtype=np.int64), capacity
    for j in range(len(sizes) - 1, -1, -1):
        layout[j] = choices[j][room]
        room -= layout[j] * sizes[j]
    return layout


def best_layouts(sizes: np.ndarray, wanted: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Layouts and how often to use each, rounded down, for ``wanted`` pieces of each size in the fewest sequences.

    Starts with layouts of one size each.  The prices that they put on a piece
    show which layout would save most; it replaces one of them until none saves.
    """
    layouts = np.diag(capacity // sizes).astype(float)
    for _ in range(20 * len(sizes)):
        price = np.linalg.solve(layouts.T, np.ones(len(sizes)))
        new = fullest_layout(sizes, price, capacity)
        if new @ price < 1.0001:
            break
        used, change = np.linalg.solve(layouts, wanted), np.linalg.solve(layouts, new)
        ratio = np.full(len(sizes), np.inf)
        np.divide(used, change, out=ratio, where=change > 1e-9)
        layouts[:, np.argmin(ratio)] = new
    used = np.floor(np.linalg.solve(layouts, wanted) + 1e-6).astype(np.int64)
    return [(layout.astype(np.int64), int(n)) for layout, n in zip(np.rint(layouts.T), used) if n > 0]


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence, numbered from 0, and the offset in it of pieces with the given lengths."""
    sequence, offset = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    order = np.argsort(-lengths, kind="stable")
    full, long = np.searchsorted(-lengths[order], [-capacity, -int(capacity * SHORT)], side="right")
    sequence[order[:full]] = np.arange(full)
    groups = np.array_split(order[full:long], min(GROUPS, long - full)) if long > full else []
    sizes = np.array([lengths[g[0]] for g in groups], dtype=np.int64)
    pieces = _Shelf(capacity)
    for i, size in zip(order[full:].tolist(), lengths[order[full:]].tolist()):
        pieces.put(size, i)

    # Long pieces take the places of their groups; the last place goes to the piece that fits most tightly.
    gaps, sequences = _Shelf(capacity), int(full)
    for layout, times in best_layouts(sizes, np.array([len(g) for g in groups], dtype=float), capacity) if groups else []:
        places = np.repeat(sizes, layout).tolist()
        for _ in range(times):
            room, taken = capacity, []
            for size in [*places[:-1], capacity]:
                length = pieces.longest(min(size, room))
                if length:
                    taken.append((pieces.take(length), length, capacity - room))
                    room -= length
            if room > capacity * GAP:
                # The right pieces have run out; others may serve these better.
                for i, length, _ in taken:
                    pieces.put(length, i)
                break
            for i, _, at in taken:
                sequence[i], offset[i] = sequences, at
            gaps.put(room, sequences)
            sequences += 1

    # The others, longest first, go where they leave the smallest gap.
    while length := pieces.longest(capacity):
        i, room = pieces.take(length), gaps.shortest(length)
        if room is None:
            room, target = capacity, sequences
            sequences += 1
        else:
            target = gaps.take(room)
        sequence[i], offset[i] = target, capacity - room
        gaps.put(room - length, target)
    return sequence, offset


class _Shelf:
    """Things sorted by a size from 0 to ``capacity``; the bits of ``sizes`` say which sizes are there."""

    def __init__(self, capacity: int):
        self.things: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.sizes = 0

    def put(self, size: int, thing: int) -> None:
        self.things[size].append(thing)
        self.sizes |= 1 << size

    def take(self, size: int) -> int:
        thing = self.things[size].pop()
        if not self.things[size]:
            self.sizes ^= 1 << size
        return thing

    def longest(self, most: int) -> int:
        """The largest size up to ``most``, or 0."""
        return max((self.sizes & (2 << most) - 1).bit_length() - 1, 0)

    def shortest(self, least: int) -> int | None:
        """The smallest size from ``least`` on."""
        rest = self.sizes >> least
        return least + (rest & -rest).bit_length() - 1 if rest else None


def pack_best_fit(docs: DataFrame, vocabulary: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Tokenise every whole text, end it with ``end_id``, and pack all of them into few sequences of ``capacity`` tokens.

    ``vocabulary`` is the path of a byte-level BPE file that every executor can
    open.  Only documents longer than a sequence are cut, into full sequences;
    the first piece takes the remainder.  Returns one row per piece: ``doc_id``,
    ``piece`` (from 0), ``start`` (the document's tokens before it), ``length``,
    ``ids`` (binary, little-endian unsigned 32-bit), ``sequence_id`` and
    ``offset`` (the piece's place in it, without gaps).  A null text counts as
    empty: its only piece is the end token.  Repeated rows are packed each;
    other columns are ignored.
    """
    def packed(rows: list[tuple], first: int) -> Iterator[pa.RecordBatch]:
        sequence, offset = pack_lengths(np.array([r[3] for r in rows], dtype=np.int64), capacity)
        order = np.lexsort((offset, sequence))
        for at in range(0, len(order), 8192):
            some = order[at: at + 8192]
            columns = [pa.array(c, k) for c, k in zip(zip(*[rows[i] for i in some.tolist()]),
                                                      (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sequence[some] + first), pa.array(offset[some])],
                                             ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(vocabulary, LibraryCodec)
        end = np.array([end_id], dtype="<u4").tobytes()
        # A task has far fewer than 2**40 sequences, and each takes at least one row.
        rows, tokens, first = [], 0, TaskContext.get().partitionId() << 40
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    ids = bpe.encode(text or "") + end
                    n = len(ids) // 4
                    tokens += n
                    cuts = [0, *range(n % capacity or min(n, capacity), n + 1, capacity)]
                    rows += [(doc_id, piece, a, b - a, ids[4 * a: 4 * b]) for piece, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                if tokens >= BLOCK_TOKENS:
                    yield from packed(rows, first)
                    first += len(rows)
                    rows, tokens = [], 0
        if rows:
            yield from packed(rows, first)

    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return source.mapInArrow(run, PIECES)
