"""A Merkle tree over a document table, with a proof for every document.

Each source has a tree of its own over its documents, every three neighbours
having one parent; the roots of the sources are the leaves of a last tree.
Trees are built in blocks of five levels.  A block's roots are the leaves of
the next block up, so a table of any size takes a few rounds, and no task
holds more than one block of 243 leaves at a time.

Within a block, digests lie in a van Emde Boas layout: the upper half of the
levels first, then each subtree below it, every part again split at half its
height.  Digests that a proof needs together lie close together, whatever the
size of a cache line, and their places follow from level and index alone.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator, Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastegraph.session import stored

WAYS, BLOCK_LEVELS = 3, 5
BLOCK = WAYS ** BLOCK_LEVELS
DIGEST = 32
PROOF = "array<struct<before:string,after:string>>"


@functools.cache
def places(levels: int) -> list[np.ndarray]:
    """For each level from the root down, where a full tree of so many levels stores its digests."""
    if levels == 1:
        return [np.zeros(1, dtype=np.int64)]
    upper, lower = places(levels // 2), places(levels - levels // 2)
    size = sum(map(len, upper))
    first = size + np.arange(WAYS ** len(upper)) * sum(map(len, lower))
    return upper + [(first[:, None] + level).ravel() for level in lower]


def height(leaves: int) -> int:
    """Levels above ``leaves`` nodes until one is left, within a block at most."""
    return next((h for h in range(BLOCK_LEVELS) if WAYS ** h >= leaves), BLOCK_LEVELS)


def build_block(leaves: list[str], levels: int) -> bytes:
    """All digests over ``leaves``, ``levels`` up, each in its place."""
    at = places(levels + 1)
    out = bytearray(DIGEST * sum(map(len, at)))
    for level in range(levels, -1, -1):
        if level < levels:
            leaves = [sha256("".join(leaves[i: i + WAYS]).encode()).hexdigest() for i in range(0, len(leaves), WAYS)]
        for place, digest in zip(at[level].tolist(), leaves):
            out[DIGEST * place: DIGEST * (place + 1)] = bytes.fromhex(digest)
    return bytes(out)


def block_proofs(nodes: bytes, leaves: int, levels: int) -> list[list[tuple[str, str]]]:
    """For each leaf, the digests before and after its ancestor in the ancestor's run, from the leaf up."""
    steps = []
    for level in range(levels, 0, -1):
        digests = [nodes[DIGEST * p: DIGEST * (p + 1)].hex() for p in places(levels + 1)[level][:leaves].tolist()]
        steps.append([("".join(digests[i - i % WAYS: i]), "".join(digests[i + 1: i - i % WAYS + WAYS])) for i in range(leaves)])
        leaves = -(-leaves // WAYS)
    return [[step[i // WAYS ** up] for up, step in enumerate(steps)] for i in range(len(steps[0]) if steps else leaves)]


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes = [build_block(leaves, height(n)) for leaves, n in zip(batch.column(3).to_pylist(), batch.column(2).to_pylist())]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(nodes, pa.binary())], ["tree", "block", "n_nodes", "nodes"])


def _prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())])))
    for batch in batches:
        tree, block, n_nodes, nodes = (c.to_pylist() for c in batch.columns)
        for at in range(0, batch.num_rows, 16):
            proofs = [[[{"before": a, "after": b} for a, b in proof] for proof in block_proofs(x, min(BLOCK, n - BLOCK * b), height(n))]
                      for b, n, x in zip(block[at: at + 16], n_nodes[at: at + 16], nodes[at: at + 16])]
            yield pa.RecordBatch.from_arrays([batch.column(0)[at: at + 16], batch.column(1)[at: at + 16], pa.array(proofs, kind)],
                                             ["tree", "block", "proofs"])


def _numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """``rows`` with their ``position`` from 0 in their ``tree``, in the given order.

    All rows are sorted together, so a tree with most of them is spread over
    many tasks.  The row numbers that tasks assign grow with the order; a tree's
    rows in earlier tasks are added up from one count for each tree and task.
    """
    rows = stored(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                  .withColumn("number", F.monotonically_increasing_id()))
    task = F.shiftright("number", 33).alias("task")
    counts = rows.groupBy("tree", task).agg(F.min("number").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy("tree").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    shifts = counts.select("tree", "task", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    return (rows.withColumn("task", task).join(shifts, ["tree", "task"])
            .withColumn("position", F.col("number") + F.col("shift")).drop("number", "shift", "task"))


def _proven(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Roots ``(tree, root)`` and proofs ``(tree, position, proof)`` for ``leaves(tree, position, digest)``."""
    sizes, rounds = leaves.groupBy("tree").agg(F.count("*").alias("n_nodes")), []
    while True:
        blocks = (leaves.groupBy("tree", F.floor(F.col("position") / BLOCK).alias("block"))
                  .agg(F.array_sort(F.collect_list(F.struct("position", "digest"))).alias("leaves"))
                  .join(sizes, "tree").select("tree", "block", "n_nodes", F.col("leaves.digest").alias("leaves")))
        rounds.append(stored(blocks.mapInArrow(_build, "tree string, block long, n_nodes long, nodes binary")))
        leaves = rounds[-1].select("tree", F.col("block").alias("position"),
                                   F.lower(F.hex(F.substring("nodes", 1, DIGEST))).alias("digest"))
        if rounds[-1].where("block > 0").isEmpty():
            break
        sizes = sizes.select("tree", F.ceil(F.col("n_nodes") / BLOCK).alias("n_nodes"))
    above = None
    for blocks in reversed(rounds):
        own = blocks.mapInArrow(_prove, f"tree string, block long, proofs array<{PROOF}>")
        if above is not None:
            own = own.join(above.select("tree", F.col("position").alias("block"), F.col("proof").alias("upper")), ["tree", "block"])
        own = own.select("*", F.posexplode("proofs").alias("place", "lower"))
        above = own.select("tree", (F.col("block") * BLOCK + F.col("place")).alias("position"),
                           (F.concat("lower", "upper") if "upper" in own.columns else F.col("lower")).alias("proof"))
    return leaves.select("tree", F.col("digest").alias("root")), above


def record_digest(*columns: Column | str) -> Column:
    """SHA-256, in hex, of the values: each its UTF-8 length, a colon and itself, or ``-`` for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])
                  .cast("binary"), 256)


def build_manifest(docs: DataFrame, columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
                   carry: Sequence[str] = ()) -> DataFrame:
    """The leaf, the roots and a proof for every row of ``docs``.

    The digest of the named ``columns`` is a row's leaf.  Returns ``doc_id``,
    ``source``, ``leaf``, ``subroot`` (of its source), ``root`` (of the table)
    and ``proof``: for each level up to the root, the joined digests before and
    after the node on the way; :func:`folded` turns a leaf and a proof into a
    root.  Columns named in ``carry`` come back in a struct ``row``.

    Documents stand in their source by ``doc_id``, null first; repeated ones
    each have a leaf, in the order of their digests.  Documents without a source
    form one of their own, before the others.  An empty table gives no rows.
    """
    rest = [F.struct(*carry).alias("row")] if carry else []
    source = F.col("source").cast("string")
    # "-" sorts before all names, which begin with "=".
    rows = _numbered(docs.select(F.coalesce(F.concat(F.lit("="), source), F.lit("-")).alias("tree"), "doc_id",
                                 record_digest(*columns).alias("digest"), *rest), ["doc_id", "digest"])
    subroots, lower = _proven(rows.select("tree", "position", "digest"))
    tops = stored(_numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("root").alias("digest")), ["name"]))
    root, upper = _proven(tops.select("tree", "position", "digest"))
    tops = (tops.join(upper, ["tree", "position"]).join(root, "tree")
            .select(F.col("name").alias("tree"), F.col("digest").alias("subroot"), "root", F.col("proof").alias("upper")))
    return (rows.join(lower, ["tree", "position"]).join(tops, "tree")
            .select("doc_id", F.when(F.col("tree") != "-", F.substr("tree", F.lit(2))).alias("source"), F.col("digest").alias("leaf"),
                    "subroot", "root", F.concat("proof", "upper").alias("proof"), *(["row"] if carry else [])))


def folded(leaf: Column | str, proof: Column | str = "proof") -> Column:
    """The root that ``leaf`` leads to: equal to the manifest's only if the record is unchanged."""
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]).cast("binary"), 256))


def proof_digest(proof: Column | str = "proof") -> Column:
    """SHA-256, in hex, of all digests of a proof in order."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "").cast("binary"), 256)
