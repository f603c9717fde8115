"""Near-duplicate documents by a multi-index Hamming join of b-bit MinHash signatures.

A document's signature holds the low 16 bits of 40 minima of its hashed word
shingles.  Two signatures differ in about ``(1 - similarity)`` of their places.
They are cut into 8 chunks of 5 places, and each chunk is indexed once for
every place that may be wrong in it.  By the pigeonhole principle every pair
that differs in at most 15 places agrees in some index entry; of pairs with
similarity 0.8, about 1 in 40,000 agrees in none.  Links are then confirmed on
the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegraph.llm.hashing import mix, shingle_sets, slices
from tastegraph.operators.graph import connected_components
from tastegraph.session import stored

CHUNKS, CHUNK_PLACES = 8, 5
PLACES = CHUNKS * CHUNK_PLACES
_U = np.uint64
_SEEDS = mix(np.arange(1, 2 * PLACES + 1, dtype=_U) * _U(0xA0761D6478BD642F))


def signatures(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Low 16 bits of each set's minimum under 40 hash functions, one row per set; no set may be empty."""
    first = np.cumsum(counts) - counts
    out = np.empty((len(counts), PLACES), dtype=_U)
    for k in range(PLACES):
        least = np.minimum.reduceat((shingles ^ _SEEDS[2 * k]) * (_SEEDS[2 * k + 1] | _U(1)), first)
        out[:, k] = mix(least) & _U(0xFFFF)
    return out


def index_entries(signature: np.ndarray) -> np.ndarray:
    """For every chunk and every place of it that may be wrong, a hash of the other places."""
    out = []
    for chunk in range(CHUNKS):
        for wrong in range(CHUNK_PLACES):
            value = np.full(len(signature), chunk * CHUNK_PLACES + wrong + 1, dtype=_U)
            for place in range(CHUNK_PLACES):
                if place != wrong:
                    value = mix(value * _U(0x9E3779B97F4A7C15) + signature[:, chunk * CHUNK_PLACES + place])
            out.append(value)
    return np.stack(out, axis=1)


def _texts(column: pa.Array) -> list[bytes]:
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def _profiles(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = _texts(batch.column(1))
            for a, b in slices(texts):
                shingles, counts = shingle_sets(texts[a:b], words)
                full = np.flatnonzero(counts)
                entries = np.zeros((b - a, PLACES), dtype=_U)
                digest = np.zeros((b - a, 2), dtype=_U)
                if len(full):
                    first = (np.cumsum(counts) - counts)[full]
                    entries[full] = index_entries(signatures(shingles, counts[full]))
                    digest[full, 0] = np.add.reduceat(mix(shingles ^ _SEEDS[0]), first)
                    digest[full, 1] = np.add.reduceat(mix(shingles ^ _SEEDS[1]), first)
                keys = pa.ListArray.from_arrays(np.arange(0, (b - a) * PLACES + 1, PLACES, dtype=np.int32),
                                                pa.array(entries.view(np.int64).ravel()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[a:b], pa.array(counts.astype(np.int64)), pa.array(digest[:, 0].view(np.int64).copy()),
                     pa.array(digest[:, 1].view(np.int64).copy()), keys], ["doc_id", "n_shingles", "d1", "d2", "keys"])
    return run


def _sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = _texts(batch.column(1))
            for a, b in slices(texts):
                shingles, counts = shingle_sets(texts[a:b], words)
                stops = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[a:b], pa.ListArray.from_arrays(stops, pa.array(shingles.view(np.int64)))], ["id", "shingles"])
    return run


def _with_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs(a, b, ...)`` with the set ``t`` of ``a`` and the set ``s`` of ``b``.

    Each pair brings the set of ``b`` along; that of ``a``, which may be the
    centre of many pairs, joins last, where large partitions can be split.
    """
    mine = sets.select(F.col("id").alias("b"), F.col("shingles").alias("s"))
    centre = sets.select(F.col("id").alias("a"), F.col("shingles").alias("t"))
    return pairs.join(mine, "b").join(centre, "a")


def _compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``pairs(a, b)`` with the sizes of both sets, of their difference, and whether they are similar enough."""
    shared = F.size(F.array_intersect("s", "t"))
    return (_with_sets(pairs, sets)
            .select("a", "b", F.size("t").alias("centre_size"), F.size("s").alias("size"), shared.alias("shared"))
            .select("a", "b", "centre_size", "size", (F.col("size") + F.col("centre_size") - 2 * F.col("shared")).alias("apart"),
                    (100 * F.col("shared") >= percent * (F.col("size") + F.col("centre_size") - F.col("shared"))).alias("linked")))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id
    that can be reached over links) and ``kept`` (the document has that id).
    Null and wordless texts have no shingles and link with nothing.  Rows with
    a null doc_id take no part and are kept with a null component.  Rows that
    repeat a doc_id share its component.

    Documents with equal sets count as one.  Within each index entry, every
    document is compared with the one that shares most entries with others;
    copies of one original all link to it.  Documents of one entry that are
    still in different components are then searched for links by what sets them
    apart from that centre; see :func:`_open_pairs`.  No step collects an entry.
    """
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    profiles = stored(source.mapInArrow(_profiles(words), "doc_id long, n_shingles long, d1 long, d2 long, keys array<long>"))
    used = profiles.where("n_shingles > 0 and doc_id is not null")
    classes = stored(used.groupBy("d1", "d2").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("n")))
    firsts = used.dropDuplicates(["doc_id"]).join(classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi")

    entries = firsts.select(F.explode("keys").alias("key"), F.col("doc_id").alias("id"))
    shared = stored(entries.groupBy("key").agg(F.count("*").alias("members")).where("members > 1"))
    members = stored(entries.join(shared, "key"))
    centrality = stored(members.groupBy("id").agg(F.sum("members").alias("weight")))
    sets = stored(source.join(centrality.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
                  .mapInArrow(_sets(words), "id long, shingles array<long>").dropDuplicates(["id"]))
    centres = stored(members.join(centrality, "id").groupBy("key")
                     .agg(F.max(F.struct("weight", -F.col("id"))).alias("c")).select("key", (-F.col("c.col2")).alias("a")))
    stars = members.join(centres, "key").where(F.col("a") != F.col("id")).select("a", F.col("id").alias("b")).distinct()
    stars = stored(_compared(stars, sets, percent))
    links = stars.where("linked").select("a", "b")
    found = stored(connected_components(links))

    more = stored(_compared(_open_pairs(stars, found, sets, percent), sets, percent).where("linked").select("a", "b"))
    if not more.isEmpty():
        found = stored(connected_components(links.unionByName(more)))

    groups = classes.join(found.withColumnRenamed("id", "class_id"), "class_id", "left").select(
        "d1", "d2", F.coalesce("component_id", "class_id").alias("component_id"))
    groups = stored(groups.join(classes.where("n > 1 ").select("d1", "d2", F.lit(True).alias("copies")), ["d1", "d2"], "left")
                    .where((F.col("copies")) | F.col("component_id").isNotNull()))
    return (profiles.select("doc_id", "n_shingles", "d1", "d2").join(groups, ["d1", "d2"], "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.col("component_id")))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def _open_pairs(stars: DataFrame, found: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` compared with one centre, in different components, that may still be similar.

    Sets of the sizes ``s`` and ``t`` are similar if at most ``q * (s + t)``
    shingles are in only one of them, with ``q = (100 - percent) / (100 + percent)``.
    If ``x`` and ``y`` differ from their centre by ``dx`` and ``dy`` shingles, of
    which they share ``o``, they differ from each other by ``dx + dy - 2 * o``.
    At least one of them is not similar to the centre, so a link needs a shared
    difference, and mostly many.  Differences are listed in one order, added
    shingles before missing ones, as few documents add the same.  The first
    one shared must then come early enough in both lists to leave room for
    ``o``.  No link is lost by this.
    """
    far, near = 100 + percent, 100 - percent
    placed = stars.join(found.withColumnRenamed("id", "b"), "b", "left").withColumn("component_id", F.coalesce("component_id", "b"))
    placed = stored(placed)
    opened = placed.groupBy("a").agg(F.min("component_id").alias("lo"), F.max("component_id").alias("hi")).where("lo < hi").select("a")
    # Twice the fewest shared differences that a link needs, whatever the partner.
    least = F.when(F.col("linked"), far * F.col("apart") + near * (F.col("centre_size") - F.col("size"))).otherwise(
        far * F.col("apart") - near * (F.col("centre_size") + F.col("size"))) / far
    listed = F.concat(F.array_sort(F.array_except("s", "t")), F.array_sort(F.array_except("t", "s")))
    first = F.slice(listed, 1, (F.col("apart") + 1 - F.greatest(F.lit(1), F.ceil(least / 2))).cast("int"))
    rows = stored(_with_sets(placed.join(opened, "a"), sets).select(
        F.col("a").alias("centre"), F.col("b").alias("id"), "component_id", "size", "apart", F.posexplode(first).alias("place", "shingle")))
    x, y = rows.alias("x"), rows.alias("y")
    room = F.least(F.col("x.apart") - F.col("x.place"), F.col("y.apart") - F.col("y.place"))
    similar = far * (F.col("x.apart") + F.col("y.apart") - 2 * room) <= near * (F.col("x.size") + F.col("y.size"))
    pairs = x.join(y, (F.col("x.centre") == F.col("y.centre")) & (F.col("x.shingle") == F.col("y.shingle"))
                   & (F.col("x.id") < F.col("y.id")) & (F.col("x.component_id") != F.col("y.component_id")) & similar)
    return stored(pairs.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct())
