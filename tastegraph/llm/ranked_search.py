"""Ranked search for the words of queries in all documents, exact to the last score.

Documents are indexed in shards of a few thousand, with the words of the
queries only.  In each shard a query first adds up its short lists, term by
term.  Their sums then act as one more list beside the long ones, and all of
them are read together, document by document: a list whose best score cannot
lift a document into the results any more finds no new candidates, and is only
looked up for those that others have found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastegraph.llm.hashing import slices, word_hashes
from tastegraph.session import work_dir

#: ASCII characters other than letters and digits separate terms; all others are part of one.
MARKS = np.zeros(256, dtype=bool)
MARKS[[*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = True
#: Queries that are answered in one pass over the documents.
QUERIES = 5_000
#: Entries of the lists that a query may add up before it reads the others together.
SHORT = 2_048
#: Neighbouring documents that are scored at a time.
STRETCH = 2_048
INDEX = "docs array<long>, sizes array<long>, terms array<int>, df array<int>, at array<int>, tf array<int>"


def _texts(column: pa.Array) -> list[bytes]:
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def index_texts(doc_ids: np.ndarray, texts: list[bytes], vocabulary: np.ndarray) -> list[np.ndarray]:
    """One shard: documents by id with their numbers of terms; terms with the places and counts of their documents."""
    order = np.argsort(doc_ids, kind="stable")
    texts = [texts[i] for i in order.tolist()]
    sizes, keys, counts = [], [], []
    for a, b in slices(texts):
        hashes, n = word_hashes(texts[a:b], separates=MARKS)
        term = np.minimum(np.searchsorted(vocabulary, hashes), max(len(vocabulary) - 1, 0))
        known = vocabulary[term] == hashes if len(vocabulary) else np.zeros(len(hashes), dtype=bool)
        key, count = np.unique(term[known] * len(texts) + np.repeat(np.arange(a, b), n)[known], return_counts=True)
        sizes.append(n)
        keys.append(key)
        counts.append(count)
    key, count = np.concatenate(keys), np.concatenate(counts)
    by_term = np.argsort(key)
    term, at = np.divmod(key[by_term], len(texts))
    terms, df = np.unique(term, return_counts=True)
    return [doc_ids[order], np.concatenate(sizes), terms, df, at, count[by_term]]


def _index(vocabulary: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                shard = index_texts(batch.column(0).to_numpy(), _texts(batch.column(1)), vocabulary)
                kinds = [pa.int64(), pa.int64(), *[pa.int32()] * 4]
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays([0, len(x)], pa.array(x.astype(k.to_pandas_dtype()))) for x, k in zip(shard, kinds)],
                    ["docs", "sizes", "terms", "df", "at", "tf"])
    return run


class _Best:
    """The best ``k`` documents of one query so far."""

    def __init__(self, k: int):
        self.k, self.docs, self.scores = k, np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)

    @property
    def least(self) -> int:
        """A score below this is of no use."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, docs: np.ndarray, scores: np.ndarray) -> None:
        docs, scores = np.concatenate((self.docs, docs)), np.concatenate((self.scores, scores))
        order = np.lexsort((docs, -scores))[: self.k]
        self.docs, self.scores = docs[order], scores[order]


def search_shard(lists: list[tuple[np.ndarray, np.ndarray]], doc_ids: np.ndarray, best: _Best) -> None:
    """Add the best documents of a shard; ``lists`` hold places of documents, ascending, and scores, one list for each term."""
    lists = sorted(lists, key=lambda x: len(x[0]))
    total = np.cumsum([len(x[0]) for x in lists])
    short = int(np.searchsorted(total, SHORT, side="right"))
    if short > 1:
        at, place = np.unique(np.concatenate([x[0] for x in lists[:short]]), return_inverse=True)
        sums = np.zeros(len(at), dtype=np.int64)
        np.add.at(sums, place, np.concatenate([x[1] for x in lists[:short]]))
        lists = [(at, sums), *lists[short:]]
    lists.sort(key=lambda x: int(x[1].max()))
    bounds = np.cumsum([int(x[1].max()) for x in lists])
    edges = range(0, len(doc_ids), STRETCH)
    cuts = [np.searchsorted(x[0], [*edges, len(doc_ids)]).tolist() for x in lists]
    for i, first in enumerate(edges):
        least = best.least
        # Documents that are only in the first lists, with the lowest bounds, cannot reach the results.
        looked_up = int(np.searchsorted(bounds, least, side="left"))
        if looked_up == len(lists):
            return
        scores = np.zeros(min(STRETCH, len(doc_ids) - first), dtype=np.int64)
        for (at, gain), cut in zip(lists[looked_up:], cuts[looked_up:]):
            scores[at[cut[i]: cut[i + 1]] - first] += gain[cut[i]: cut[i + 1]]
        found = np.flatnonzero(scores)
        scores = scores[found]
        for j in range(looked_up - 1, -1, -1):
            alive = scores + bounds[j] >= least
            found, scores = found[alive], scores[alive]
            at, gain = (x[cuts[j][i]: cuts[j][i + 1]] for x in lists[j])
            if not len(found) or not len(at):
                continue
            place = np.minimum(np.searchsorted(at, found + first), len(at) - 1)
            scores = scores + np.where(at[place] == found + first, gain[place], 0)
        alive = scores >= least
        if alive.any():
            best.add(doc_ids[found[alive] + first], scores[alive])


def _search(queries: list[np.ndarray], weights: np.ndarray, n_docs: int, n_terms: int, k: int):
    """Best documents of each query; ``queries`` hold term numbers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [_Best(k) for _ in queries]
        for batch in batches:
            for row in range(batch.num_rows):
                doc_ids, sizes, terms, df, at, tf = (c[row].values.to_numpy() for c in batch.columns)
                if not len(terms):
                    continue
                tf = tf.astype(np.int64)
                length = 10 + 90 * sizes * n_docs // n_terms
                gain = np.repeat(weights[terms], df) * (1_000_000_000 * tf // (1000 * tf + 8 * length[at]))
                stops = np.cumsum(df)
                for query, results in zip(queries, best):
                    i = np.searchsorted(terms, query)
                    i = i[(i < len(terms)) & (terms[np.minimum(i, len(terms) - 1)] == query)]
                    lists = [(at[b - n: b], gain[b - n: b]) for b, n in zip(stops[i].tolist(), df[i].tolist())]
                    if lists:
                        search_shard(lists, doc_ids, results)
        for number, results in enumerate(best):
            if len(results.docs):
                yield pa.RecordBatch.from_arrays([pa.array([number] * len(results.docs), pa.int32()), pa.array(results.docs), pa.array(results.scores)],
                                                 ["query", "doc_id", "score"])
    return run


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents that match each query best: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    ``docs`` needs ``doc_id`` and ``text``, ``queries`` needs ``item_id`` and
    ``text``; other columns are ignored.  A term is a run of letters and digits
    or of any characters beyond ASCII; only A-Z are lower-cased.  Rare terms
    count more, and repetitions and long documents less (BM25 with k1 = 0.8 and
    b = 0.9, in integers).  Equal scores go by doc_id; scores of 0 are left out.

    Null and empty texts match nothing.  Documents without a doc_id take no
    part, repeated ones each count, and queries that share an item_id are one
    query.  Terms go by 64-bit hashes.  Queries are read in blocks of 5,000,
    with one pass over the documents for each.
    """
    spark, out = docs.sparkSession, None
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")
    for items in _blocks(queries):
        hashes = {item: np.unique(word_hashes(texts, separates=MARKS)[0]) for item, texts in items.items()}
        vocabulary = np.unique(np.concatenate(list(hashes.values())))
        path = work_dir(spark, "search-index")
        source.mapInArrow(_index(vocabulary), INDEX).write.parquet(path)
        index = spark.read.parquet(path)
        n_docs, n_terms = index.select(F.size(F.filter("sizes", lambda n: n > 0)).alias("n"),
                                       F.aggregate("sizes", F.lit(0).cast("long"), lambda a, n: a + n).alias("t")).agg(F.sum("n"), F.sum("t")).first()
        weights = np.zeros(len(vocabulary), dtype=np.int64)
        df = index.select(F.explode(F.arrays_zip("terms", "df")).alias("x")).groupBy("x.terms").agg(F.sum("x.df").alias("df"))
        for term, n in df.collect():
            weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1)))
        numbers = [np.searchsorted(vocabulary, h) for h in hashes.values()]
        found = index.mapInArrow(_search(numbers, weights, n_docs or 0, n_terms or 1, k), "query int, doc_id long, score long")
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        names = spark.createDataFrame(list(enumerate(items)), f"query int, item_id {queries.schema['item_id'].dataType.simpleString()}")
        ranked = (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).join(F.broadcast(names), "query")
                  .select("item_id", "rank", "doc_id", "score"))
        out = ranked if out is None else out.unionByName(ranked)
    return out if out is not None else queries.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"),
                                                      F.lit(0).cast("long").alias("score")).limit(0)


def _blocks(queries: DataFrame) -> Iterator[dict]:
    """Texts of the queries by item, ``QUERIES`` items at a time."""
    block: dict = {}
    for item, text in queries.select("item_id", F.col("text").cast("string")).orderBy("item_id").toLocalIterator():
        if item not in block and len(block) == QUERIES:
            yield block
            block = {}
        block.setdefault(item, []).append((text or "").encode())
    if block:
        yield block
