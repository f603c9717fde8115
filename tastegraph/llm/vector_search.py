"""Exact search for the largest inner products, with a KD-tree for each shard of the vectors."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegraph.session import stored

#: Vectors in a leaf of a tree and in a shard.
LEAF, SHARD = 64, 8192
#: Queries that are sent to a shard at once, about.
BLOCK = 8192


@dataclass
class Node:
    """A box that just holds its vectors; inner nodes are split at a median."""

    low: np.ndarray
    high: np.ndarray
    rows: np.ndarray | None = None
    parts: tuple[Node, Node] | None = None

    def bound(self, query: np.ndarray) -> float:
        """No vector in the box has a larger inner product with ``query``."""
        return float(np.maximum(query * self.low, query * self.high).sum())


def build_tree(vectors: np.ndarray, rows: np.ndarray) -> Node:
    """Split at the median of the widest side until a leaf remains."""
    mine = vectors[rows]
    low, high = mine.min(axis=0), mine.max(axis=0)
    side = int(np.argmax(high - low)) if len(low) else 0
    if len(rows) <= LEAF or not len(low) or low[side] == high[side]:
        return Node(low, high, rows=rows)
    order = rows[np.argsort(mine[:, side], kind="stable")]
    half = len(order) // 2
    return Node(low, high, parts=(build_tree(vectors, order[:half]), build_tree(vectors, order[half:])))


def search_tree(root: Node, vectors: np.ndarray, ids: np.ndarray, query: np.ndarray, own: int, k: int,
                least: float) -> list[tuple[int, int]]:
    """The best ``(score, -id)`` of a shard, best first.

    Boxes are opened by falling bound, until none can reach the k-th best
    score.  ``least`` is a k-th best score known from elsewhere.
    """
    found: list[tuple[int, int]] = []
    boxes = [(-root.bound(query), 0, root)]
    count = 0
    while boxes and -boxes[0][0] >= max(least, found[0][0] if len(found) == k else least):
        node = heapq.heappop(boxes)[2]
        if node.parts:
            for part in node.parts:
                count += 1
                heapq.heappush(boxes, (-part.bound(query), count, part))
            continue
        scores = vectors[node.rows] @ query
        floor = max(least, found[0][0] if len(found) == k else least)
        for i in np.flatnonzero(scores >= floor).tolist():
            row = node.rows[i]
            if ids[row] != own:
                entry = int(scores[i]), -int(ids[row])
                if len(found) < k:
                    heapq.heappush(found, entry)
                elif entry > found[0]:
                    heapq.heapreplace(found, entry)
    return sorted(found, reverse=True)


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1)


def _search(k: int):
    """Answers of one shard to one block of queries, as rows of query, vector and score."""
    def run(key: tuple, shard: pa.Table, queries: pa.Table) -> pa.Table:
        rows = []
        if shard.num_rows and queries.num_rows:
            vectors = _matrix(shard["vector"].combine_chunks())
            ids = shard["vec_id"].to_numpy()
            tree = build_tree(vectors, np.arange(len(ids)))
            wanted = _matrix(queries["asked_vector"].combine_chunks())
            for query, own, least in zip(wanted, queries["asked_query_id"].to_pylist(), queries["asked_least"].to_pylist()):
                best = search_tree(tree, vectors, ids, query, own, k, -np.inf if least is None else least)
                rows += [(own, -i, score) for score, i in best]
        columns = list(zip(*rows)) or [[], [], []]
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])
    return run


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """The ``k`` largest inner products of each query vector with all other vectors, exactly.

    ``vectors`` needs ``vec_id`` and ``embedding``; ``is_query`` picks the
    queries.  Components become ``floor(scale * x)``, so scores are integers;
    they are exact while they stay below 2**53.  Returns ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score``; ties go to the smaller id, and a query
    with fewer than ``k`` partners gets them all.

    Vectors that are null or hold a null or non-finite component take no part,
    nor do rows without an id.  Only vectors of equal length are compared.
    Rows that repeat an id are candidates each, never of their own id.  Every
    query first searches one shard; the k-th score found there then prunes its
    search of the others.
    """
    x = F.col("embedding")
    fine = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    clean = vectors.where(F.col("vec_id").isNotNull() & x.isNotNull() & fine).select(
        F.col("vec_id").cast("long").alias("vec_id"), is_query.alias("is_query"), F.size(x).alias("size"),
        F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("double")).alias("vector"))
    clean = stored(clean)
    sizes = clean.groupBy("size").agg(F.count("*").alias("n"), F.count_if("is_query").alias("asked")).select(
        "size", F.ceil(F.col("n") / SHARD).cast("int").alias("shards"), F.ceil(F.col("asked") / BLOCK).cast("int").alias("blocks"))
    placed = clean.join(sizes, "size").withColumn("shard", F.pmod(F.xxhash64("vec_id"), "shards").cast("int"))
    shards = placed.select("size", "shard", "blocks", "vec_id", "vector")
    queries = placed.where("is_query").select("size", "shards", "blocks", F.col("vec_id").alias("query_id"), "vector").distinct()

    def answers(asked: DataFrame, shards: DataFrame) -> DataFrame:
        # Both sides come from one table, so one gets columns of its own.
        asked = asked.select(*[F.col(c).alias(f"asked_{c}") for c in ("size", "shard", "block", "query_id", "vector", "least")])
        return (shards.groupBy("size", "shard", "block").cogroup(asked.groupBy("asked_size", "asked_shard", "asked_block"))
                .applyInArrow(_search(k), "query_id long, vec_id long, score long"))

    home = F.pmod(F.xxhash64("query_id", F.lit(1)), "shards").cast("int")
    # A shard is home to no more queries than it has vectors, about, so they are one block.
    first = stored(answers(queries.select("size", home.alias("shard"), F.lit(0).alias("block"), "query_id", "vector", F.lit(None).cast("double").alias("least")),
                           shards.withColumn("block", F.lit(0))))
    known = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).cast("double").alias("least"))
    others = (queries.join(known, "query_id", "left")
              .withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))).where(F.col("shard") != home)
              .select("size", "shard", F.pmod(F.xxhash64("query_id", "vector"), "blocks").cast("int").alias("block"), "query_id", "vector", "least"))
    every = shards.where("blocks > 0").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    found = first.unionByName(answers(others, every))
    best = F.slice(F.sort_array(F.collect_list(F.struct("score", (-F.col("vec_id")).alias("v"))), asc=False), 1, k)
    return (found.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best").alias("p", "b"))
            .select("query_id", (F.col("p") + 1).cast("int").alias("rank"), (-F.col("b.v")).alias("vec_id"), F.col("b.score").alias("score")))
