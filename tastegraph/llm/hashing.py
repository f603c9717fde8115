"""Vectorised hashing of words and word shingles over batches of UTF-8 texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_U = np.uint64
#: Bytes of text hashed at a time; one longer document is a slice of its own.
SLICE_BYTES = 1 << 18
_STEP = _U(0x9E3779B97F4A7C15)
_powers = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any bits of the result can serve as a hash."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=_U) * _STEP)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: 0x20 and 0x09 to 0x0D separate words; all other bytes are part of one.
SEPARATES = np.zeros(256, dtype=bool)
SEPARATES[[0x20, *range(0x09, 0x0E)]] = True


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd multiplier and of its inverse modulo 2**64, for positions 0 to n."""
    if _powers.get("n", 0) < n:
        base = 0xD6E8FEB86659FD93
        size = max(n, SLICE_BYTES) + 1
        tables = []
        for factor in (base, pow(base, -1, 1 << 64)):
            table = np.full(size, factor, dtype=_U)
            table[0] = 1
            tables.append(np.cumprod(table, dtype=_U))
        _powers.update(n=size - 1, tables=tables)
    return _powers["tables"]


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Running hash before each byte and after the last; see :func:`range_hash`."""
    power, _ = _power_table(len(data))
    out = np.zeros(len(data) + 1, dtype=_U)
    np.cumsum(_BYTE_VALUES[data] * power[: len(data)], out=out[1:])
    return out


def range_hash(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the bytes from ``start`` to ``end``, equal wherever the bytes are equal."""
    _, inverse = _power_table(len(prefix))
    return mix((prefix[end] - prefix[start]) * inverse[start] + (end - start).astype(_U) * _STEP)


def slices(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    """Ranges of documents whose texts have about ``SLICE_BYTES`` together."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > SLICE_BYTES:
            yield first, i
            first, size = i, 0
        size += len(text) + 1
    if first < len(texts):
        yield first, len(texts)


def word_hashes(texts: list[bytes], lower: bool = True, separates: np.ndarray = SEPARATES) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, in order, and the number of words of each text.

    ``lower`` folds A-Z only.  ``separates`` says for each byte whether it ends
    words; a space must.  A text without words has the count 0.
    """
    data = np.frombuffer(b" ".join([*texts, b""]), dtype=np.uint8)
    if lower:
        data = _LOWER[data]
    apart = separates[data]
    edge = np.flatnonzero(np.diff(np.concatenate(([True], apart, [True])).view(np.int8)))
    start, end = edge[0::2], edge[1::2]
    stops = np.cumsum([len(t) + 1 for t in texts])
    counts = np.diff(np.searchsorted(start, stops), prepend=0)
    return range_hash(prefix_hash(data), start, end), counts


def shingle_sets(texts: list[bytes], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of every text, one text after the other, and their counts.

    A text with fewer than ``words`` words has its whole word sequence as its
    only shingle; a text without words has none.
    """
    hashes, counts = word_hashes(texts)
    doc = np.repeat(np.arange(len(texts)), counts)
    first = np.cumsum(counts) - counts
    found, owner = [], []
    for n in range(1, words + 1):
        # Full shingles, or the whole of a text that has just n words.
        at = np.arange(max(0, len(hashes) - n + 1))
        at = at[doc[at] == doc[at + n - 1]] if n == words else first[(counts == n)]
        value = np.full(len(at), n, dtype=_U)
        for j in range(n):
            value = mix(value * _STEP + hashes[at + j])
        found.append(value)
        owner.append(doc[at])
    value, owner = np.concatenate(found), np.concatenate(owner)
    order = np.lexsort((value, owner))
    value, owner = value[order], owner[order]
    new = np.ones(len(value), dtype=bool)
    new[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    return value[new], np.bincount(owner[new], minlength=len(texts))
