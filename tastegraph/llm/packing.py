"""Packing of tokenised documents into training sequences by power-of-two decomposition.

A document is cut into pieces whose lengths are powers of two: as many of the
longest length as fit, then the binary digits of the rest.  Pieces of equal
length form a bucket, from which a trainer draws whole batches.  Each piece is
a sequence of its own, so no sequence crosses documents and none is padded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegraph.llm.bpe import LibraryCodec, codec

PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary"


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """``tokens`` as a falling sum of powers of two of at most ``longest``, itself a power of two."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack_documents(docs: DataFrame, vocabulary: str, longest: int = 1024, end_id: int = 0) -> DataFrame:
    """Tokenise every whole text, end it with ``end_id``, and cut it into power-of-two sequences.

    ``vocabulary`` is the path of a byte-level BPE file that every executor can
    open.  Returns one row per piece: ``doc_id``, ``start`` (the document's
    tokens before it), ``length`` (also its bucket), ``doc_tokens``, ``ids``
    (binary, little-endian unsigned 32-bit), ``sequence_id`` (unique) and
    ``offset`` (0: a sequence holds one piece).  A null text counts as empty:
    its only piece is the end token.  Repeated rows are packed each; other
    columns are ignored.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(vocabulary, LibraryCodec)
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows = []
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    ids = bpe.encode(text or "") + end
                    start, tokens = 0, len(ids) // 4
                    for n in piece_lengths(tokens, longest):
                        rows.append((doc_id, start, n, tokens, ids[4 * start: 4 * (start + n)]))
                        start += n
                kinds = [pa.int64()] * 4 + [pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                 ["doc_id", "start", "length", "doc_tokens", "ids"])

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return source.mapInArrow(run, PIECES).select(
        "*", F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"))


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Write packed pieces with a folder for each length, from which a trainer reads batches of equal sequences."""
    pieces.write.partitionBy("length").parquet(path)
