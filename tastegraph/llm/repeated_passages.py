"""Removal of passages that occur earlier in the corpus, exact to the byte, with suffix arrays.

Every window of ``length`` bytes goes by the lowest hash of the short
strings in it, so equal windows meet under the same hash wherever they are.
Runs of windows whose hash occurs only once in the corpus are done with.  The
text of the others travels to the task of its hash, where a suffix array over
a block of such texts puts equal windows next to each other.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegraph.llm.hashing import prefix_hash, range_hash, slices
from tastegraph.llm.suffix_array import same_as_previous, suffix_array
from tastegraph.session import stored

#: Bytes of the string whose hash a window goes by; shorter ones recur by chance in a large corpus.
ANCHOR = 32
#: From so many occurrences on, about 1 MB of text, windows go by a longer string, which few of them share.
COMMON = 5_000
#: From so many on, each window goes by all of its bytes, so that only equal ones meet in a task.
VERY_COMMON = 200_000
#: Parts that a task remembers to have sent; when it forgets them, it only sends some again.
SEEN = 200_000
#: Bytes of text in one suffix array, which takes about 80 times as much memory.
BLOCK = 1 << 19
_PLACE = np.uint64(0xFFFFFFFF)


def window_runs(data: np.ndarray, sizes: np.ndarray, length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows that go by the same string, as ``(document, start, windows, hash)``.

    ``data`` holds the documents of the given ``sizes`` one after the other.
    A window goes by the leftmost of the strings in it that hash lowest.  Equal
    windows have it at the same distance, so no two of them share a run.
    """
    if len(data) < length:
        return tuple(np.zeros(0, dtype=t) for t in (np.int64, np.int64, np.int64, np.uint64))
    at = np.arange(len(data) - anchor + 1)
    hashes = range_hash(prefix_hash(data), at, at + anchor)
    least = (hashes & ~_PLACE) | at.astype(np.uint64)
    left, span = length - anchor + 1, 1
    while 2 * span <= left:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if left > span:
        least = np.minimum(least[: span - left], least[left - span:])
    windows = np.maximum(sizes - length + 1, 0)
    doc = np.repeat(np.arange(len(sizes)), windows)
    start = np.arange(len(doc)) - np.repeat(np.cumsum(windows) - windows, windows)
    place = (least[start + (np.cumsum(sizes) - sizes)[doc]] & _PLACE).astype(np.int64)
    first = np.flatnonzero(np.diff(place, prepend=-1))
    return doc[first], start[first], np.diff(np.append(first, len(doc))), hashes[place[first]]


def _bytes(column: pa.Array) -> list[bytes]:
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress the second column, as whole texts are most of what is shuffled."""
    pack = zstandard.ZstdCompressor(level=3).compress
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            yield part.set_column(1, "text", pa.array(map(pack, _bytes(part.column(1))), pa.binary()))


def _unpacked(column: pa.Array) -> list[bytes]:
    unpack = zstandard.ZstdDecompressor().decompress
    return [unpack(x) for x in column.to_pylist()]


def _joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(texts), dtype=np.uint8), np.array([len(t) for t in texts], dtype=np.int64)


def _runs(length: int):
    """Rows of hash, document and place: ``start * length + windows``, as a run has fewer windows than that."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = _bytes(batch.column(1))
            for a, b in slices(texts):
                doc, start, windows, value = window_runs(*_joined(texts[a:b]), length, min(ANCHOR, length // 2 + 1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(value.view(np.int64)), batch.column(0).take(pa.array(doc + a)),
                     pa.array(start * length + windows)], ["key", "doc_id", "place"])
    return run


def _send_once(rows: list[tuple], seen: dict[bytes, tuple[int, int]]) -> list[tuple]:
    """Parts of one document to search; those that this task has sent from an earlier place become ranges to remove."""
    out, ranges = [], []
    for key, doc_id, start, part in sorted(rows, key=lambda row: row[2]):
        if seen.get(part, (doc_id, start)) < (doc_id, start):
            if ranges and ranges[-1][0] <= start <= ranges[-1][1]:
                ranges[-1][1] = max(ranges[-1][1], start + len(part))
            else:
                ranges.append([start, start + len(part)])
        else:
            if len(seen) >= SEEN:
                seen.clear()
            seen[part] = doc_id, start
            out.append((key, doc_id, start, None, part))
    # A range belongs to no hash; its document spreads such rows evenly.
    return out + [(doc_id, doc_id, a, b, None) for a, b in ranges]


def _cut(length: int):
    """Texts of the runs listed with each document; the more common their hash, the longer the string they go by."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = {}
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                rows = []
                part = part.filter(part.column(2).is_valid())
                for doc_id, text, runs in zip(part.column(0).to_pylist(), _unpacked(part.column(1)), part.column(2)):
                    place, key, common = (runs.values.field(i).to_numpy(zero_copy_only=False) for i in range(3))
                    start, windows = np.divmod(place, length)
                    found = [(k, doc_id, s, text[s: s + w + length - 1])
                             for s, w, k, c in zip(start.tolist(), windows.tolist(), key.tolist(), common.tolist()) if not c]
                    for level, anchor in ((1, length - 15), (2, length)):
                        at_level = common == level
                        if not at_level.any():
                            continue
                        marked = np.zeros(len(text) + 2, dtype=np.int32)
                        np.add.at(marked, start[at_level], 1)
                        np.add.at(marked, start[at_level] + windows[at_level], -1)
                        marked = np.cumsum(marked) > 0
                        edge = np.flatnonzero(np.diff(marked, prepend=False, append=False))
                        stretches = [(a, text[a: b + length - 1]) for a, b in zip(edge[0::2].tolist(), edge[1::2].tolist())]
                        doc, begin, count, value = window_runs(*_joined([t for _, t in stretches]), length, anchor)
                        found += [(k, doc_id, stretches[d][0] + s, stretches[d][1][s: s + w + length - 1])
                                  for d, s, w, k in zip(doc.tolist(), begin.tolist(), count.tolist(), value.view(np.int64).tolist())]
                    rows += _send_once(found, seen)
                if rows:
                    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                     ["key", "doc_id", "start", "stop", "part"])
    return run


def repeated_windows(parts: list[bytes], length: int) -> np.ndarray:
    """For every byte of the joined ``parts``, whether a window of ``length`` starts there and also earlier."""
    data, sizes = _joined(parts)
    starts = np.ones(len(data), dtype=bool)
    starts[(np.cumsum(sizes)[:, None] - np.arange(1, length)).ravel()] = False
    order = suffix_array(data, length)
    order = order[starts[order]]
    repeated = np.zeros(len(data), dtype=bool)
    if len(order):
        first = np.flatnonzero(~same_as_previous(data, order, length))
        count = np.diff(np.append(first, len(order)))
        repeated[order] = order != np.repeat(np.minimum.reduceat(order, first), count)
    return repeated


def _search(length: int):
    """Byte ranges to remove, from parts that come sorted by hash, document and place."""
    def ranges(groups: list[dict[bytes, tuple[int, int]]]) -> list[tuple[int, int, int]]:
        parts = [(text, *place) for group in groups for text, place in group.items()]
        if not parts:
            return []
        repeated = repeated_windows([p[0] for p in parts], length)
        edge = np.flatnonzero(np.diff(repeated, prepend=False, append=False))
        a, b = edge[0::2], edge[1::2]
        begins = np.cumsum([0] + [len(p[0]) for p in parts])
        part = np.searchsorted(begins, a, side="right") - 1
        return [(parts[p][1], parts[p][2] + s, parts[p][2] + e + length - 1)
                for p, s, e in zip(part.tolist(), (a - begins[part]).tolist(), (b - begins[part]).tolist())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, size, key, group, before = [], 0, None, {}, None
        for batch in batches:
            out = []
            for k, doc_id, start, stop, part in zip(*(c.to_pylist() for c in batch.columns)):
                if part is None:
                    out.append((doc_id, start, stop))
                    continue
                if k != key:
                    if len(group) > 1:
                        groups.append(group)
                        size += sum(map(len, group))
                        if size >= BLOCK:
                            out += ranges(groups)
                            groups, size = [], 0
                    key, group = k, {}
                if part not in group:
                    group[part] = doc_id, start
                elif before != (doc_id, start):  # a row that is there twice is no repetition
                    out.append((doc_id, start, start + len(part)))
                before = doc_id, start
            yield _ranges(out)
        if len(group) > 1:
            groups.append(group)
        yield _ranges(ranges(groups))
    return run


def _ranges(rows: list[tuple[int, int, int]]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[], [], []]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int32(), pa.int32()))],
                                      ["doc_id", "a", "b"])


def _remove(characters: bool):
    """Cut the listed ranges out; columns after the third pass through."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts, kept, removed, spans = _unpacked(part.column(1)), [], [], []
                for text, cuts in zip(texts, part.column(2).to_pylist()):
                    pieces, end, n = [], 0, 0
                    for a, b in sorted((c["a"], c["b"]) for c in cuts or []):
                        if a > end or not n:
                            pieces.append(text[end:a])
                            n += 1
                        end = max(end, b)
                    pieces.append(text[end:])
                    if n and characters:
                        pieces = [p.decode("utf-8", "ignore").encode() for p in pieces]
                    kept.append(b"".join(pieces))
                    removed.append(len(text) - len(kept[-1]))
                    spans.append(n)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(map(len, texts), pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()),
                     pa.array(kept, pa.binary()), *part.columns[3:]],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", *part.schema.names[3:]])
    return run


def remove_repeated_passages(docs: DataFrame, length: int = 100, carry: Sequence[str] = (), characters: bool = False) -> DataFrame:
    """Remove every byte that lies in a string of ``length`` bytes which also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or further left in
    the same one; strings may overlap, and the input decides, not what is left
    of it.  Matches never cross documents.  Returns ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (removed runs) and ``kept`` (the remaining UTF-8
    bytes, which may begin or end inside a character).  With ``characters``,
    what a cut leaves of a character goes as well.

    A null text counts as empty.  A row without a doc_id is returned whole.
    Rows that repeat a doc_id must repeat its text, and count as one document.
    Columns named in ``carry`` come back in a struct ``row``; others are ignored.
    """
    rest = [F.struct(*carry).alias("row")] if carry else []
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), *rest)
    runs = source.select("doc_id", "text").where("doc_id is not null").mapInArrow(_runs(length), "key long, doc_id long, place long")
    repeated = stored(runs.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
                      .select("key", F.when(F.col("n") >= VERY_COMMON, 2).when(F.col("n") >= COMMON, 1).otherwise(0).alias("common")))
    wanted = (runs.join(repeated, "key").groupBy("doc_id")
              .agg(F.collect_list(F.struct("place", "key", "common")).alias("runs")))
    carried = f", row {source.schema['row'].dataType.simpleString()}" if carry else ""
    by_doc = source.mapInArrow(_packed, f"doc_id long, text binary{carried}").repartition("doc_id")
    # Both joins are outer ones on all columns, so that they share one shuffle of the texts.
    parts = (by_doc.join(wanted, "doc_id", "left").select("doc_id", "text", "runs", *(["row"] if carry else []))
             .mapInArrow(_cut(length), "key long, doc_id long, start int, stop int, part binary"))
    cuts = (parts.repartition("key").sortWithinPartitions("key", "doc_id", "start")
            .mapInArrow(_search(length), "doc_id long, a int, b int")
            .groupBy("doc_id").agg(F.collect_list(F.struct("a", "b")).alias("cuts")))
    return (by_doc.join(cuts, "doc_id", "left").select("doc_id", "text", "cuts", *(["row"] if carry else []))
            .mapInArrow(_remove(characters), f"doc_id long, n_bytes long, n_removed long, n_spans long, kept binary{carried}"))
