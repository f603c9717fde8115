"""Similar users by Jaccard similarity of their rated-movie sets.

Two candidate searches feed one exact scorer:

* MinHash LSH: each user keeps, per hash table, the smallest seeded hash of
  its movies; users agreeing in any table are candidates.  A pair with
  similarity J is found with probability 1 - (1 - J)^tables.
* Prefix filtering, for exact answers: movies are ordered rarest first and
  a user with n movies keeps its first n - ceil(t n) + 1 as a prefix.  Any
  pair with Jaccard >= t shares a prefix movie, so joining prefixes on movie
  finds every such pair while popular movies, which sit at the end of every
  set, are never paired up.  Lowering t step by step until enough pairs
  pass gives exact top-k lists; t = 0 is the plain all-pairs join and is
  reached only when the data has too few similar pairs.

Candidates carry ids only.  For scoring, users are dealt into blocks: a user's
movie array travels once to each block with candidates for it, and each block
travels once, however many pairs there are.

Users with thousands of movies share some with nearly everyone.  Where the
prefixes would list every pair more than once, ``user_blocks`` compares all users.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastegraph.operators.ratings import active_users, beside_ratings
from tastegraph.operators.user_blocks import all_neighbors, all_pairs, band_counts
from tastegraph.session import stored

# Jaccard thresholds tried in turn by the exact searches; 0 means all pairs.
THRESHOLDS = (0.8, 0.5, 0.3, 0.1, 0.0)
_EPS = 1e-9
# Users whose movie arrays are scored together.
BLOCK_USERS = 64
# So many times more are compared with each other at once.
WIDE = 8


def user_movies(ratings: DataFrame, min_ratings: int = 2500) -> DataFrame:
    """Distinct (user_id, movie_id) of users with at least ``min_ratings`` rows, every row counting."""
    active = active_users(ratings, min_ratings).select("user_id")
    return (
        ratings.filter(F.col("movie_id").isNotNull())
        .join(beside_ratings(active, min_ratings), on="user_id", how="left_semi")
        .select("user_id", "movie_id")
        .distinct()
    )


def movie_sets(movies: DataFrame) -> DataFrame:
    """Sorted movie array and its size per user, from distinct (user_id, movie_id)."""
    return movies.groupBy("user_id").agg(F.array_sort(F.collect_list("movie_id")).alias("items")).select(
        "user_id", F.size("items").alias("n_items"), "items"
    )


def user_vectors(ratings: DataFrame, min_ratings: int = 2500) -> DataFrame:
    """Binary user x movie vectors as sorted index arrays; dim is the highest movie id of all ratings + 1."""
    dim = ratings.agg(F.max("movie_id") + F.lit(1)).scalar()
    return movie_sets(user_movies(ratings, min_ratings)).select(
        "user_id", dim.cast("bigint").alias("dim"), F.col("n_items").alias("n_nonzero"),
        F.col("items").alias("indices"),
    )


def minhash_signatures(movies: DataFrame, tables: int = 5, seed: int = 42) -> DataFrame:
    """Per user and table t, the smallest hash of (seed, t, movie) over the user's movies.

    All tables are computed in one partial aggregation, so each movie row
    is read once and a heavy user is reduced map-side.
    """
    mins = [F.min(F.xxhash64(F.lit(seed), F.lit(t), F.col("movie_id"))).alias(f"h{t}") for t in range(tables)]
    per_user = movies.groupBy("user_id").agg(*mins)
    stacked = F.array(*[F.struct(F.lit(t).alias("table_id"), F.col(f"h{t}").alias("min_hash")) for t in range(tables)])
    return per_user.select("user_id", F.inline(stacked))


def lsh_candidates(signatures: DataFrame) -> DataFrame:
    """Distinct pairs (user_1 < user_2) whose signatures agree in at least one table."""
    a = signatures.select(F.col("user_id").alias("user_1"), "table_id", "min_hash")
    b = signatures.select(F.col("user_id").alias("user_2"), "table_id", "min_hash")
    return (
        a.join(b, on=["table_id", "min_hash"], how="inner")
        .filter(F.col("user_1") < F.col("user_2"))
        .select("user_1", "user_2")
        .distinct()
    )


def score_pairs(pairs: DataFrame, sets: DataFrame, *, tables: int = 0, must_share: bool = True) -> DataFrame:
    """Exact shared count and Jaccard of candidate pairs.

    With ``tables``, ``sets`` carries each user's signature array ``sig`` and
    an ``agree`` flag tells whether the pair is a MinHash candidate.
    ``must_share`` drops pairs sharing nothing; prefix candidates always
    share a movie, so they skip that second intersection.
    """
    extra = ["sig"] if tables else []
    n_blocks = sets.agg(F.ceil(F.count(F.lit(1)) / F.lit(BLOCK_USERS))).scalar()
    block = lambda user: F.pmod(F.xxhash64(user), n_blocks)
    partners = pairs.groupBy("user_1", block("user_2").alias("block")).agg(F.collect_set("user_2").alias("partners"))
    own = sets.select(F.col("user_id").alias("user_1"), F.col("n_items").alias("n_1"), F.col("items").alias("items_1"),
                      *[F.col(c).alias(f"{c}_1") for c in extra])
    members = sets.groupBy(block("user_id").alias("block")).agg(
        F.collect_list(F.struct("user_id", "n_items", "items", *extra)).alias("members"))

    def compared(other: F.Column) -> F.Column:
        agree = F.lit(False)
        for t in range(tables):
            agree = agree | (F.col("sig_1")[t] == other["sig"][t])
        return F.struct(other["user_id"].alias("user_2"), other["n_items"].alias("n_2"),
                        F.size(F.array_intersect("items_1", other["items"])).alias("common_count"), agree.alias("agree"))

    wanted = F.filter("members", lambda m: F.array_contains("partners", m["user_id"]))
    joined = partners.join(own, on="user_1", how="inner").join(members, on="block", how="inner").select(
        "user_1", "n_1", F.inline(F.transform(wanted, compared)))
    if must_share:
        joined = joined.filter(F.col("common_count") > 0)
    return joined.select(
        "user_1", "user_2", "common_count",
        (F.col("common_count") / (F.col("n_1") + F.col("n_2") - F.col("common_count"))).alias("jaccard"),
        *(["agree"] if tables else []))


def signature_sets(movies: DataFrame, tables: int, seed: int) -> DataFrame:
    """``movie_sets`` plus each user's MinHash signature as an array ordered by table."""
    signatures = minhash_signatures(movies, tables, seed)
    sig = signatures.groupBy("user_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("table_id", "min_hash"))), lambda x: x["min_hash"]).alias("sig"))
    return movie_sets(movies).join(sig, on="user_id", how="inner")


def lsh_top_pairs(movies: DataFrame, k: int = 100, tables: int = 5, seed: int = 42,
                  first_threshold: float = THRESHOLDS[0]) -> DataFrame:
    """The k best MinHash candidate pairs, without listing every candidate of a crowded bucket.

    Prefix candidates are scored together with a check that their
    signatures agree in some table.  The k-th best agreeing pair bounds the
    answer from below, so one more prefix round at that bound is exact;
    when too few agreeing pairs exist, the bucket join itself is used.
    """
    ranked = ranked_movies(movies).persist(StorageLevel.MEMORY_AND_DISK)
    sets = signature_sets(movies, tables, seed).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if crowded(ranked, sets, first_threshold):
            return stored(top_pairs(all_pairs(sets, BLOCK_USERS * WIDE, best=k, tables=tables), k))
        scored = scored_candidates(ranked, sets, first_threshold, tables).filter("agree") \
            .drop("agree").persist(StorageLevel.MEMORY_AND_DISK)
        bound = _kth_best(scored, k)
        if bound < first_threshold:
            scored.unpersist()
            if bound > 0 and crowded(ranked, sets, bound):
                scored = all_pairs(sets, BLOCK_USERS * WIDE, bound, best=k, tables=tables)
            elif bound > 0:
                scored = scored_candidates(ranked, sets, bound, tables).filter("agree").drop("agree") \
                    .filter(F.col("jaccard") >= F.lit(bound))
            else:
                pairs = lsh_candidates(minhash_signatures(movies, tables, seed))
                scored = score_pairs(pairs, sets.drop("sig"))
            scored = scored.persist(StorageLevel.MEMORY_AND_DISK)
        top = stored(scored.orderBy(*pair_order()).limit(k))
        scored.unpersist()
        return top
    finally:
        ranked.unpersist()
        sets.unpersist()


def lsh_similar_pairs(ratings: DataFrame, min_ratings: int = 2500, tables: int = 5, seed: int = 42) -> DataFrame:
    """Every MinHash candidate pair of active users that shares a movie, scored exactly."""
    movies = user_movies(ratings, min_ratings)
    return score_pairs(lsh_candidates(minhash_signatures(movies, tables, seed)), movie_sets(movies))


def pair_order() -> list[F.Column]:
    """Best pairs first: Jaccard, then shared count, descending; ties by ids."""
    return [F.desc("jaccard"), F.desc("common_count"), F.asc("user_1"), F.asc("user_2")]


def top_pairs(scored: DataFrame, k: int = 100) -> DataFrame:
    """The k best pairs by Jaccard, then shared count, then ids; a bounded top-k, not a full sort."""
    return scored.orderBy(*pair_order()).limit(k)


def ranked_movies(movies: DataFrame) -> DataFrame:
    """Each user's movies numbered rarest first (audience size, then id), with the set size.

    The window runs per user over distinct movies, so it is bounded by the
    catalogue, not by how many rows a user has.
    """
    audience = movies.groupBy("movie_id").agg(F.count(F.lit(1)).alias("audience"))
    order = Window.partitionBy("user_id").orderBy("audience", "movie_id")
    whole = Window.partitionBy("user_id")
    return (
        movies.join(audience, on="movie_id", how="inner")
        .select("user_id", "movie_id",
                (F.row_number().over(order) - F.lit(1)).alias("pos"),
                F.count(F.lit(1)).over(whole).alias("n_items"))
    )


def _prefix(ranked: DataFrame, threshold: float) -> DataFrame:
    keep = F.col("n_items") - F.ceil(F.col("n_items") * F.lit(threshold) - F.lit(_EPS)) + F.lit(1)
    return ranked.filter(F.col("pos") < keep).select("user_id", "movie_id", "n_items")


def crowded(ranked: DataFrame, sets: DataFrame, threshold: float) -> bool:
    """Whether users share so many prefix movies at ``threshold`` that comparing all of them is less work."""
    audience = _prefix(ranked, threshold).groupBy("movie_id").agg(F.count(F.lit(1)).cast("double").alias("n"))
    users = sets.agg(F.count(F.lit(1)).cast("double")).scalar()
    return bool(audience.agg((F.sum(F.col("n") * F.col("n")) > users * users).alias("crowded")).first().crowded)


def prefix_candidates(ranked: DataFrame, threshold: float) -> DataFrame:
    """Pairs (user_1 < user_2) that share a prefix movie at ``threshold`` and pass the size filter."""
    prefix = _prefix(ranked, threshold)
    a = prefix.select(F.col("user_id").alias("user_1"), "movie_id", F.col("n_items").alias("n_1"))
    b = prefix.select(F.col("user_id").alias("user_2"), "movie_id", F.col("n_items").alias("n_2"))
    small, large = F.least("n_1", "n_2"), F.greatest("n_1", "n_2")
    return (
        a.join(b, on="movie_id", how="inner")
        .filter((F.col("user_1") < F.col("user_2")) & (small >= large * F.lit(threshold) - F.lit(_EPS)))
        .select("user_1", "user_2")
        .distinct()
    )


def scored_candidates(ranked: DataFrame, sets: DataFrame, threshold: float, tables: int = 0) -> DataFrame:
    """Every prefix candidate at ``threshold``, scored; a superset of the pairs reaching it."""
    return score_pairs(prefix_candidates(ranked, threshold), sets, tables=tables, must_share=False)


def pairs_at_least(ranked: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """All pairs with Jaccard >= ``threshold`` (all pairs sharing a movie at 0), scored exactly."""
    if crowded(ranked, sets, threshold):
        return all_pairs(sets, BLOCK_USERS * WIDE, threshold)
    scored = scored_candidates(ranked, sets, threshold)
    return scored if threshold <= 0 else scored.filter(F.col("jaccard") >= F.lit(threshold))


def _kth_best(scored: DataFrame, k: int) -> float:
    """The k-th best Jaccard among scored pairs, or 0 when fewer than k were scored."""
    row = scored.orderBy(F.desc("jaccard")).limit(k).agg(F.count(F.lit(1)).alias("n"), F.min("jaccard").alias("j")).first()
    return float(row.j) if row.n >= k and row.j is not None else 0.0


def exact_pairs(movies: DataFrame) -> DataFrame:
    """Every pair of users sharing at least one movie, scored; quadratic in each movie's audience."""
    return pairs_at_least(ranked_movies(movies), movie_sets(movies), 0.0)


def exact_top_pairs(movies: DataFrame, k: int = 100, first_threshold: float = THRESHOLDS[0]) -> DataFrame:
    """The exact k most similar pairs, found with prefix filtering in at most two rounds.

    Round one scores every prefix candidate at ``first_threshold``.  Those
    are real pairs, so their k-th best Jaccard t is a lower bound on the
    true k-th best; if it is below the first threshold, round two lists
    every pair with Jaccard >= t (all pairs when t is 0), which must contain
    the true top k.
    """
    ranked = ranked_movies(movies).persist(StorageLevel.MEMORY_AND_DISK)
    sets = movie_sets(movies).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if crowded(ranked, sets, first_threshold):
            return stored(top_pairs(all_pairs(sets, BLOCK_USERS * WIDE, best=k), k))
        scored = scored_candidates(ranked, sets, first_threshold).persist(StorageLevel.MEMORY_AND_DISK)
        bound = _kth_best(scored, k)
        if bound < first_threshold:
            scored.unpersist()
            scored = pairs_at_least(ranked, sets, bound).persist(StorageLevel.MEMORY_AND_DISK)
        top = stored(scored.orderBy(*pair_order()).limit(k))
        scored.unpersist()
        return top
    finally:
        ranked.unpersist()
        sets.unpersist()


def neighbor_order(shared_first: bool = True) -> list[F.Column]:
    """Closest neighbors first: Jaccard, then (unless told otherwise) shared count, descending; ties by id."""
    return [F.desc("jaccard"), *([F.desc("common_count")] if shared_first else []), F.asc("neighbor_id")]


def _directed(scored: DataFrame) -> DataFrame:
    return scored.select(F.col("user_1").alias("user_id"), F.col("user_2").alias("neighbor_id"),
                         "common_count", "jaccard").unionByName(
        scored.select(F.col("user_2").alias("user_id"), F.col("user_1").alias("neighbor_id"),
                      "common_count", "jaccard"))


def prefix_neighbors(ranked: DataFrame, threshold: float, users: DataFrame) -> DataFrame:
    """Directed candidates (user_1 in ``users``, user_2 any other user) sharing a prefix movie at ``threshold``."""
    prefix = _prefix(ranked, threshold)
    a = prefix.join(users, on="user_id", how="left_semi").select(
        F.col("user_id").alias("user_1"), "movie_id", F.col("n_items").alias("n_1"))
    b = prefix.select(F.col("user_id").alias("user_2"), "movie_id", F.col("n_items").alias("n_2"))
    small, large = F.least("n_1", "n_2"), F.greatest("n_1", "n_2")
    return (
        a.join(b, on="movie_id", how="inner")
        .filter((F.col("user_1") != F.col("user_2")) & (small >= large * F.lit(threshold) - F.lit(_EPS)))
        .select("user_1", "user_2").distinct()
    )


def nearest_neighbors(movies: DataFrame, k: int = 10, thresholds: Sequence[float] = THRESHOLDS, *,
                      shared_first: bool = True) -> DataFrame:
    """For every user, the k most similar other users that share a movie, ranked; exact.

    Every user has a threshold of their own.  The first round scores all
    prefix candidates at the highest one, and a user with k neighbors at or
    above their threshold is settled.  Others go on at the highest threshold
    that their k-th best neighbor so far reaches, which settles them, or one
    step lower if they have fewer than k.  Only users whom nothing else
    settles are compared with everyone who shares a movie with them.  If most
    users wait and share movies with nearly everyone, all are compared.  Equal
    similarities go by shared movies, then id; without ``shared_first``, by id.
    """
    ranked = ranked_movies(movies).persist(StorageLevel.MEMORY_AND_DISK)
    sets = movie_sets(movies).persist(StorageLevel.MEMORY_AND_DISK)
    order = Window.partitionBy("user_id").orderBy(*neighbor_order(shared_first))
    steps = sorted({*thresholds, 0.0}, reverse=True)
    waiting = sets.select("user_id", F.lit(steps[0]).alias("threshold"))
    settled = []
    try:
        while True:
            used = [r.threshold for r in waiting.select("threshold").distinct().collect()]
            if settled and not used:
                break
            if 2 * waiting.count() > sets.count() and crowded(ranked, sets, min(used)):
                best = all_neighbors(sets, BLOCK_USERS * WIDE, k).join(waiting.select("user_id"), on="user_id", how="left_semi")
                settled.append(stored(best.select("*", F.row_number().over(order).alias("rank")).filter(F.col("rank") <= F.lit(k))))
                break
            if not settled:
                scored = _directed(scored_candidates(ranked, sets, steps[0]))
            else:
                pairs = [prefix_neighbors(ranked, t, waiting.filter(F.col("threshold") == F.lit(t))) for t in used]
                for more in pairs[1:]:
                    pairs[0] = pairs[0].unionByName(more)
                scored = score_pairs(pairs[0], sets, must_share=False).select(
                    F.col("user_1").alias("user_id"), F.col("user_2").alias("neighbor_id"), "common_count", "jaccard")
            best = stored(scored.select("*", F.row_number().over(order).alias("rank")).filter(F.col("rank") <= F.lit(k)))
            kth = best.filter(F.col("rank") == F.lit(k)).select("user_id", F.col("jaccard").alias("kth"))
            state = waiting.join(kth, on="user_id", how="left").withColumn(
                "settled", (F.col("threshold") == F.lit(0.0)) | F.coalesce(F.col("kth") >= F.col("threshold"), F.lit(False)))
            below = F.array(*[F.lit(t) for t in steps])
            reached = F.array_max(F.filter(below, lambda t: t <= F.col("kth")))
            lower = F.array_max(F.filter(below, lambda t: t < F.col("threshold")))
            state = stored(state.select("user_id", "settled", F.when(~F.col("settled"), F.coalesce(reached, lower)).alias("threshold")))
            settled.append(best.join(state.filter("settled").select("user_id"), on="user_id", how="left_semi"))
            waiting = state.filter("not settled").select("user_id", "threshold")
    finally:
        ranked.unpersist()
        sets.unpersist()
    out = settled[0]
    for part in settled[1:]:
        out = out.unionByName(part)
    return out.select("user_id", F.col("rank").cast("int").alias("rank"), "neighbor_id", "common_count", "jaccard")


# Jaccard bands of the recall report: (name, lower bound, lower bound included).
RECALL_BANDS = [("[0.8, 1]", 0.8), ("[0.5, 0.8)", 0.5), ("[0.2, 0.5)", 0.2), ("(0, 0.2)", 0.0)]


def lsh_recall(movies: DataFrame, tables: int = 5, seed: int = 42) -> DataFrame:
    """Per Jaccard band: exact pairs, those the MinHash search finds, and their ratio."""
    exact = exact_pairs(movies)
    found = lsh_candidates(minhash_signatures(movies, tables, seed)).withColumn("_found", F.lit(1))
    band = F.when(F.col("jaccard") >= 0.8, RECALL_BANDS[0][0]).when(F.col("jaccard") >= 0.5, RECALL_BANDS[1][0]) \
        .when(F.col("jaccard") >= 0.2, RECALL_BANDS[2][0]).otherwise(RECALL_BANDS[3][0])
    counts = (
        exact.join(found, on=["user_1", "user_2"], how="left")
        .groupBy(band.alias("band"))
        .agg(F.count(F.lit(1)).alias("n_exact"), F.count("_found").alias("n_found"))
    )
    bands = movies.sparkSession.createDataFrame([(name,) for name, _ in RECALL_BANDS], "band string")
    return bands.join(counts, on="band", how="left").select(
        "band",
        F.coalesce("n_exact", F.lit(0)).cast("bigint").alias("n_exact"),
        F.coalesce("n_found", F.lit(0)).cast("bigint").alias("n_found"),
        F.try_divide(F.col("n_found").cast("double"), F.col("n_exact").cast("double")).alias("recall"),
    )


# Layouts of the band report: numbers of bands, and of hashes that must agree in one.
BANDS, BAND_ROWS = (5, 10, 20, 50), (1, 2, 4)


def band_recall(movies: DataFrame, target: float = 0.5, bands: Sequence[int] = BANDS, band_rows: Sequence[int] = BAND_ROWS,
                seed: int = 42) -> DataFrame:
    """For each layout of MinHash bands, how many candidates it gives and how many of the truly similar pairs.

    A pair is a candidate of a layout if all hashes of one band agree.  All
    layouts share the signatures of the largest one, which are computed once.
    Single hashes make candidates of nearly all pairs of users with many movies,
    so every two users are compared, and only counts leave the tasks.
    """
    sets = signature_sets(movies, max(bands) * max(band_rows), seed)
    counts = band_counts(sets, BLOCK_USERS * WIDE, target, bands, band_rows).groupBy("bands", "rows_per_band").agg(
        *[F.sum(c).alias(c) for c in ("n_similar", "n_found", "n_candidates")])
    layouts = movies.sparkSession.createDataFrame([(b, r) for b in bands for r in band_rows], "bands int, rows_per_band int")
    count = lambda column: F.coalesce(column, F.lit(0)).cast("bigint")
    return layouts.join(counts, on=["bands", "rows_per_band"], how="left").select(
        "bands", "rows_per_band", count("n_similar").alias("n_similar"), count("n_found").alias("n_found"),
        F.try_divide(F.col("n_found").cast("double"), F.col("n_similar").cast("double")).alias("recall"),
        count("n_candidates").alias("n_candidates"))


# Equivalent SQL (DuckDB dialect) for the exact searches at min_ratings 2500.

EXACT_PAIRS_CTE = """
act AS (SELECT user_id FROM ratings GROUP BY user_id HAVING count(*) >= 2500),
s AS (SELECT DISTINCT user_id, movie_id FROM ratings
      WHERE movie_id IS NOT NULL AND user_id IN (SELECT user_id FROM act)),
sz AS (SELECT user_id, count(*) AS n FROM s GROUP BY user_id),
shared AS (SELECT a.user_id AS user_1, b.user_id AS user_2, count(*) AS c
           FROM s a JOIN s b ON a.movie_id = b.movie_id AND a.user_id < b.user_id GROUP BY 1, 2),
pairs AS (SELECT user_1, user_2, CAST(c AS INTEGER) AS common_count, c / (z1.n + z2.n - c) AS jaccard
          FROM shared JOIN sz z1 ON z1.user_id = user_1 JOIN sz z2 ON z2.user_id = user_2)
"""

EXACT_TOP_PAIRS_SQL = f"""
WITH {EXACT_PAIRS_CTE}
SELECT * FROM pairs ORDER BY jaccard DESC, common_count DESC, user_1, user_2 LIMIT 100
"""

EXACT_TOP_PAIRS_REPORT_SQL = f"""
WITH {EXACT_PAIRS_CTE}
SELECT user_1, user_2, common_count AS "commonCount", jaccard AS "jaccardSim" FROM pairs
ORDER BY jaccard DESC, common_count DESC, user_1, user_2 LIMIT 100
"""

NEAREST_NEIGHBORS_SQL = f"""
WITH {EXACT_PAIRS_CTE},
d AS (SELECT user_1 AS user_id, user_2 AS neighbor_id, common_count, jaccard FROM pairs
      UNION ALL SELECT user_2, user_1, common_count, jaccard FROM pairs)
SELECT user_id, CAST(rank AS INTEGER) AS rank, neighbor_id, common_count, jaccard FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY jaccard DESC, common_count DESC, neighbor_id) AS rank FROM d)
WHERE rank <= 10
"""

USER_VECTORS_SQL = """
WITH act AS (SELECT user_id FROM ratings GROUP BY user_id HAVING count(*) >= 2500)
SELECT user_id, (SELECT max(movie_id) + 1 FROM ratings) AS dim,
       CAST(count(DISTINCT movie_id) AS INTEGER) AS n_nonzero, list_sort(list(DISTINCT movie_id)) AS indices
FROM ratings WHERE movie_id IS NOT NULL AND user_id IN (SELECT user_id FROM act) GROUP BY user_id
"""
