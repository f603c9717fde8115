"""Suffix arrays by two-stage sorting, in numpy."""

from __future__ import annotations

import numpy as np

from tastegraph.llm.hashing import prefix_hash, range_hash


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """The 8 bytes from each position on as one number that sorts as they do; zeros follow the end."""
    out = np.concatenate((data, np.zeros(8, dtype=np.uint8))).astype(np.uint64)
    for n in (1, 2, 4):
        out = (out[:-n] << np.uint64(8 * n)) | out[n:]
    return out[: len(data)]


def smaller_than_next(data: np.ndarray) -> np.ndarray:
    """Whether the suffix at each position is smaller than the one after it."""
    if not len(data):
        return np.zeros(0, dtype=bool)
    last = np.flatnonzero(np.concatenate((data[1:] != data[:-1], [True])))
    after = np.append(data[last[:-1] + 1], 0).astype(np.int16)
    after[-1] = -1  # the end sorts before everything
    return np.repeat(after > data[last], np.diff(last, prepend=-1))


def sort_directly(data: np.ndarray, at: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes ``at``, sorted by their first ``depth`` bytes; equal ones stay in any order."""
    if not len(at):
        return at
    padded = np.concatenate((data, np.zeros(depth + 8, dtype=np.uint8)))
    words = eight_bytes(padded)
    order = np.argsort(words[at])
    at = at[order]
    whole = range_hash(prefix_hash(padded), at, at + depth)
    where = np.arange(len(at))
    group = np.cumsum(np.concatenate(([0], words[at[1:]] != words[at[:-1]])))
    for done in range(8, depth, 8):
        # Only groups that still hold different strings need another look.
        first = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
        value = whole[where]
        mixed = np.minimum.reduceat(value, first) != np.maximum.reduceat(value, first)
        keep = np.repeat(mixed, np.diff(np.append(first, len(where))))
        where, group = where[keep], group[keep]
        if not len(where):
            break
        key = words[at[where] + done]
        order = np.lexsort((key, group))
        at[where], whole[where], key = at[where[order]], whole[where[order]], key[order]
        group = np.cumsum(np.concatenate(([0], (group[1:] != group[:-1]) | (key[1:] != key[:-1]))))
    return at


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """All suffixes of ``data``, sorted by their first ``depth`` bytes.

    Stage one sorts only the suffixes that are smaller than their successors.
    Stage two scans the buckets of first bytes upwards: each suffix met puts
    the one before it, if that is larger, at the end of its bucket's front.
    """
    small = smaller_than_next(data)
    direct = sort_directly(data, np.flatnonzero(small), depth)
    starts = np.searchsorted(data[direct], np.arange(257))
    fronts: list[list[np.ndarray]] = [[] for _ in range(256)]
    if len(data):
        fronts[data[-1]].append(np.array([len(data) - 1]))
    out = []
    for byte in range(256):
        wave = np.concatenate(fronts[byte]) if fronts[byte] else np.zeros(0, dtype=np.int64)
        bucket = []
        while len(wave):
            bucket.append(wave)
            before = wave[wave > 0] - 1
            wave = before[data[before] == byte]
        bucket.append(direct[starts[byte]: starts[byte + 1]])
        bucket = np.concatenate(bucket)
        out.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[~small[before] & (data[before] > byte)]
        letters = data[before]
        order = np.argsort(letters, kind="stable")
        before, letters = before[order], letters[order]
        cuts = np.flatnonzero(np.diff(letters)) + 1
        for part in np.split(before, cuts) if len(before) else []:
            fronts[data[part[0]]].append(part)
    return np.concatenate(out)


def same_as_previous(data: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix of ``order`` shares its first ``length`` bytes with the one before it."""
    words = eight_bytes(data)
    same = np.zeros(len(order), dtype=bool)
    left = np.arange(1, len(order))
    for skip in sorted({*range(0, length - 7, 8), max(0, length - 8)}):
        left = left[words[order[left] + skip] == words[order[left - 1] + skip]]
    same[left] = True
    return same
