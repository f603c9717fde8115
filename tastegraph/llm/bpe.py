"""Exact byte-pair encoding and decoding with a public byte-level vocabulary.

Merges are not replayed.  An Aho-Corasick automaton finds the longest token at
each place of a word, and a pair of neighbours is accepted only if the merge
rules would have left the boundary between them.  If no token fits, the last
choice is shortened; no place is tried twice, so the work is linear.  Decoding
looks every id up in one table of offsets into the joined token bytes.
"""

from __future__ import annotations

import functools
import json
import struct
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How byte-level vocabularies of this family cut a text into words before merging.
WORD_PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Encoded words that a Python worker remembers; beyond it, it starts anew.
REMEMBERED = 400_000
#: Longest word worth remembering.  Texts without spaces have words of any length, which hardly recur.
REMEMBERED_LENGTH = 40


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary file, as letter to byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class _Inseparable(Exception):
    """A space that doesn't begin a word."""


class _Memory(dict):
    """Results of a function by its argument; a missing one is computed and kept."""

    def __init__(self, compute):
        super().__init__()
        self.compute = compute

    def __missing__(self, key):
        out = self.compute(key)
        if len(key) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED:
                self.clear()
            self[key] = out
        return out


def pack_ids(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class Vocabulary:
    """The tokens of one vocabulary file, and how texts are split at its special tokens."""

    def __init__(self, spec: dict):
        letters, vocab = _byte_letters(), spec["model"]["vocab"]
        self.tokens = [b""] * (1 + max([*vocab.values(), *(t["id"] for t in spec["added_tokens"])]))
        for token, i in vocab.items():
            self.tokens[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        for text, i in self.special.items():
            self.tokens[i] = text.encode()
        self.ordinary = {self.tokens[i]: i for i in vocab.values() if i not in self.special.values()}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")

    def encode_ordinary(self, text: str) -> bytes:
        """Ids of a text without special tokens."""
        raise NotImplementedError

    def encode(self, text: str) -> bytes:
        """Ids of a whole text; the strings of special tokens get their own ids."""
        if any(s in text for s in self.special):
            return b"".join(pack_ids([self.special[p]]) if p in self.special else self.encode_ordinary(p)
                            for p in self.split_special.split(text) if p)
        return self.encode_ordinary(text) if text else b""


class BytePairCodec(Vocabulary):
    """Encoder and decoder for one vocabulary file; ids are little-endian unsigned 32-bit integers."""

    def __init__(self, spec: dict):
        super().__init__(spec)
        vocab, size, ordinary = spec["model"]["vocab"], len(self.tokens), self.ordinary
        # The merge that makes a token: its rank and both halves.  Single bytes have the rank -1.
        self.rank, self.halves, self.merged = [-1] * size, [None] * size, {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair, whole = (vocab[left], vocab[right]), vocab[left + right]
            self.merged[pair] = rank
            self.rank[whole], self.halves[whole] = rank, pair
        self.matches = ahocorasick.Automaton()
        for token, i in ordinary.items():
            self.matches.add_word(token.decode("latin-1"), (len(token), i))
        self.matches.make_automaton()
        self.shorter = [None] * size
        for token, i in ordinary.items():
            self.shorter[i] = next((ordinary[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in ordinary), None)
        self.compatible = _Memory(lambda pair: self._stay_apart(*pair))
        self.lengths = [len(t) for t in self.tokens]
        self.offsets = np.concatenate(([0], np.cumsum(self.lengths))).astype(np.int64)
        self.bytes = np.frombuffer(b"".join(self.tokens), dtype=np.uint8)
        self.words = _Memory(lambda word: pack_ids(self.encode_word(word.encode())))
        self.first = _Memory(self._encode_piece)
        self.spaced = _Memory(self._encode_spaced)

    def _stay_apart(self, a: int, b: int) -> bool:
        """Whether merging the bytes of ``a`` and ``b`` together ends in just these two tokens.

        Undoes the merges of both sides, latest first.  A merge across the
        boundary would have won if it ranks before the last one undone; at
        equal rank, the one further left wins.
        """
        before = len(self.merged)
        while True:
            if self.merged.get((a, b), before) < before:
                return False
            if self.rank[a] > self.rank[b]:
                before, a = self.rank[a], self.halves[a][1]
            elif self.rank[b] >= 0:
                before, b = self.rank[b] + 1, self.halves[b][0]
            else:
                return True

    def encode_word(self, word: bytes) -> list[int]:
        """Token ids of one word, the same as merging its bytes by rank."""
        size, lengths, shorter, compatible = len(word), self.lengths, self.shorter, self.compatible
        longest: list[int | None] = [None] * size
        # Of the matches that start at one place, the longest ends last.
        for end, (n, token) in self.matches.iter(word.decode("latin-1")):
            longest[end - n + 1] = token
        out: list[int] = []
        closed: set[int] = set()
        at, last = 0, -1
        while at < size:
            token = longest[at]
            while True:
                if token is None:
                    # Nothing fits here: never come back, and shorten the token before.
                    closed.add(at)
                    token = out.pop()
                    at -= lengths[token]
                    last = out[-1] if out else -1
                elif at + lengths[token] not in closed and (last < 0 or compatible[last, token]):
                    break
                token = shorter[token]
            out.append(token)
            last = token
            at += lengths[token]
        return out

    def _encode_piece(self, piece: str) -> bytes:
        return b"".join(map(self.words.__getitem__, WORD_PATTERN.findall(piece)))

    def _encode_spaced(self, piece: str) -> bytes:
        if piece.isalpha():  # one word
            return pack_ids(self.encode_word(b" " + piece.encode()))
        if piece[:-1].isalpha() and piece[-1] in ".,":  # a word and a mark of one byte
            return self.spaced[piece[:-1]] + self.words[piece[-1]]
        if not piece or piece[0].isspace():
            raise _Inseparable
        return self._encode_piece(" " + piece)

    def encode_ordinary(self, text: str) -> bytes:
        # A space before another character always begins a word, so the parts between can be encoded alone.
        pieces = text.split(" ")
        try:
            return self.first[pieces[0]] + b"".join(map(self.spaced.__getitem__, pieces[1:]))
        except _Inseparable:
            return self._encode_piece(text)

    def decode(self, ids: bytes) -> str:
        """The text of ``ids``; bytes that aren't UTF-8 become replacement characters."""
        ids = np.frombuffer(ids, dtype="<u4")
        start = self.offsets[ids]
        length = self.offsets[ids + 1] - start
        shift = start - (np.cumsum(length) - length)
        return self.bytes[np.repeat(shift, length) + np.arange(length.sum())].tobytes().decode("utf-8", "replace")


class LibraryCodec(Vocabulary):
    """The same ids from the tiktoken library, which needs little memory: for work where the encoder itself doesn't matter."""

    def __init__(self, spec: dict):
        super().__init__(spec)
        self.library = tiktoken.Encoding("words", pat_str=WORD_PATTERN.pattern, mergeable_ranks=self.ordinary, special_tokens={})

    def encode_ordinary(self, text: str) -> bytes:
        return pack_ids(self.library.encode_ordinary(text))


@functools.cache
def codec(path: str, kind: type[Vocabulary] = BytePairCodec) -> Vocabulary:
    """The codec of a vocabulary file, built once in each Python process."""
    with open(path, encoding="utf-8") as file:
        return kind(json.load(file))


def encode_documents(docs: DataFrame, vocabulary: str, decoded: bool = True) -> DataFrame:
    """Encode every whole text and, if ``decoded``, decode the ids again.

    ``vocabulary`` is the path of a byte-level BPE file that every executor
    can open.  Returns ``doc_id``, ``ids`` (binary, little-endian unsigned
    32-bit) and ``decoded`` (binary UTF-8).  A null text counts as empty and
    has no ids.  Other columns are ignored; repeated rows are encoded each.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(vocabulary)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = [bpe.encode(t or "") for t in part.column(1).to_pylist()]
                columns = [part.column(0), pa.array(ids, pa.binary())]
                if decoded:
                    columns.append(pa.array([bpe.decode(i).encode() for i in ids], pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "decoded"][: len(columns)])

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return source.mapInArrow(run, "doc_id long, ids binary" + ", decoded binary" * decoded)
