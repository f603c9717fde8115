import itertools
import random

from pyspark.sql import functions as F

from tastegraph.operators.similarity import (
    exact_pairs, exact_top_pairs, lsh_candidates, lsh_similar_pairs, lsh_top_pairs, minhash_signatures,
    nearest_neighbors, score_pairs, movie_sets, top_pairs, user_movies, user_vectors,
)
from tests.conftest import ratings_frame

SMALL = {1: {10: 5, 20: 4, 30: 3, 40: 2}, 2: {10: 4.5, 20: 3.5, 30: 2.5, 40: 1.5}, 3: {10: 1, 20: 2, 30: 3, 50: 4},
         4: {10: 3, 20: 3, 60: 3}, 5: {40: 4, 70: 2}, 6: {80: 5}}


def small_ratings(spark):
    return ratings_frame(spark, [(u, m, r) for u, items in SMALL.items() for m, r in items.items()])


def brute_pairs(sets):
    out = []
    for a, b in itertools.combinations(sorted(sets), 2):
        common = len(sets[a] & sets[b])
        if common:
            out.append((a, b, common, common / (len(sets[a]) + len(sets[b]) - common)))
    return sorted(out, key=lambda r: (-r[3], -r[2], r[0], r[1]))


def test_exact_pairs_on_the_small_fixture(spark):
    movies = user_movies(small_ratings(spark), 1)
    got = [tuple(r) for r in exact_top_pairs(movies, 100).collect()]
    want = brute_pairs({u: set(i) for u, i in SMALL.items()})
    assert [(a, b) for a, b, *_ in got] == [(1, 2), (1, 3), (2, 3), (1, 4), (2, 4), (3, 4), (1, 5), (2, 5)]
    assert [(a, b, c, round(j, 9)) for a, b, c, j in got] == [(a, b, c, round(j, 9)) for a, b, c, j in want]


def _random_sets(n_users=40, n_items=60, seed=3):
    rnd = random.Random(seed)
    sets = {}
    for u in range(1, n_users + 1):
        base = set(rnd.sample(range(n_items), rnd.randint(1, 25)))
        sets[u] = base
    for u in range(n_users + 1, n_users + 6):
        sets[u] = set(sets[u - n_users])
        sets[u].discard(min(sets[u]))
        sets[u] = sets[u] or {0}
    return sets


def _frame(spark, sets):
    return ratings_frame(spark, [(u, m, 3.0) for u, items in sets.items() for m in items])


def test_prefix_filtered_top_k_equals_brute_force(spark):
    sets = _random_sets()
    movies = user_movies(_frame(spark, sets), 1)
    want = brute_pairs(sets)
    for k in (5, 30, 200):
        got = [tuple(r) for r in exact_top_pairs(movies, k).collect()]
        assert [(a, b, c) for a, b, c, _ in got] == [(a, b, c) for a, b, c, _ in want[:k]]


def test_nearest_neighbors_equal_brute_force(spark):
    sets = _random_sets(seed=5)
    movies = user_movies(_frame(spark, sets), 1)
    got = {(r.user_id, r.rank): (r.neighbor_id, r.common_count) for r in nearest_neighbors(movies, 4).collect()}
    pairs = brute_pairs(sets)
    directed = [(a, b, c, j) for a, b, c, j in pairs] + [(b, a, c, j) for a, b, c, j in pairs]
    want = {}
    for u in sets:
        mine = sorted([p for p in directed if p[0] == u], key=lambda p: (-p[3], -p[2], p[1]))[:4]
        for rank, p in enumerate(mine, 1):
            want[(u, rank)] = (p[1], p[2])
    assert got == want


def test_lsh_pairs_are_exact_pairs_and_find_identical_sets(spark):
    sets = _random_sets(seed=11)
    sets[100] = set(sets[1])
    ratings = _frame(spark, sets)
    lsh = {(r.user_1, r.user_2): (r.common_count, r.jaccard) for r in lsh_similar_pairs(ratings, 1).collect()}
    exact = {(a, b): (c, j) for a, b, c, j in brute_pairs(sets)}
    assert set(lsh) <= set(exact)
    for key, value in lsh.items():
        assert value[0] == exact[key][0] and abs(value[1] - exact[key][1]) < 1e-12
    assert (1, 100) in lsh


def test_minhash_ignores_repeats_and_ratings(spark):
    a = ratings_frame(spark, [(1, 5, 1.0), (1, 6, 2.0), (2, 5, 4.0), (2, 5, 3.0), (2, 6, 5.0)])
    sig = {(r.user_id, r.table_id): r.min_hash for r in minhash_signatures(user_movies(a, 1), 5, 42).collect()}
    assert all(sig[(1, t)] == sig[(2, t)] for t in range(5))


def test_minhash_agreement_estimates_jaccard(spark):
    # Two sets with Jaccard 0.5; agreement over many tables should be close to it.
    ratings = ratings_frame(spark, [(1, m, 3.0) for m in range(0, 300)] + [(2, m, 3.0) for m in range(100, 400)])
    sig = minhash_signatures(user_movies(ratings, 1), 400, 1).groupBy("table_id").agg(
        F.count_distinct("min_hash").alias("d"))
    agree = sig.filter("d = 1").count() / 400
    assert abs(agree - 0.5) < 0.1


def test_user_vectors_use_the_global_dimension(spark):
    ratings = ratings_frame(spark, [(1, 3, 1.0), (1, 3, 2.0), (1, 1, 1.0), (2, 9, 1.0), (1, None, 2.0)])
    rows = {r.user_id: r for r in user_vectors(ratings, 3).collect()}
    assert set(rows) == {1}
    assert (rows[1].dim, rows[1].n_nonzero, rows[1].indices) == (10, 2, [1, 3])


def test_scores_of_large_ids_are_exact(spark):
    big = 2**40
    ratings = ratings_frame(spark, [(big, big + 1, 1.0), (big, 7, 1.0), (big + 5, big + 1, 1.0)])
    movies = user_movies(ratings, 1)
    got = [tuple(r) for r in score_pairs(lsh_candidates(minhash_signatures(movies)), movie_sets(movies)).collect()]
    assert got in ([], [(big, big + 5, 1, 0.5)])
    assert [tuple(r) for r in exact_pairs(movies).collect()] == [(big, big + 5, 1, 0.5)]


def test_lsh_top_pairs_equal_the_top_of_all_candidates(spark):
    sets = _random_sets(seed=13)
    ratings = _frame(spark, sets)
    movies = user_movies(ratings, 1)
    every = lsh_similar_pairs(ratings, 1, 3, 9)
    for k in (3, 25, 400):
        want = [tuple(r) for r in top_pairs(every, k).collect()]
        got = [tuple(r) for r in lsh_top_pairs(movies, k, 3, 9).collect()]
        assert got == want


def test_recall_report_counts_exact_pairs_per_band(spark):
    from tastegraph.operators.similarity import lsh_recall
    sets = _random_sets(seed=17)
    got = {r.band: (r.n_exact, r.n_found, r.recall) for r in lsh_recall(user_movies(_frame(spark, sets), 1), 5, 4).collect()}
    bands = {"[0.8, 1]": 0, "[0.5, 0.8)": 0, "[0.2, 0.5)": 0, "(0, 0.2)": 0}
    for _, _, _, j in brute_pairs(sets):
        name = "[0.8, 1]" if j >= 0.8 else "[0.5, 0.8)" if j >= 0.5 else "[0.2, 0.5)" if j >= 0.2 else "(0, 0.2)"
        bands[name] += 1
    assert {b: v[0] for b, v in got.items()} == bands
    assert all(v[1] <= v[0] for v in got.values())
    assert got["[0.8, 1]"][2] in (None, 1.0) or got["[0.8, 1]"][2] >= 0.8


def test_lsh_scores_agree_with_mllib_minhash(spark):
    from pyspark.ml.feature import MinHashLSH
    from pyspark.ml.linalg import Vectors
    sets = _random_sets(seed=19)
    data = spark.createDataFrame([(u, Vectors.sparse(100, sorted(items), [1.0] * len(items))) for u, items in sets.items()],
                                 ["user_id", "features"])
    model = MinHashLSH(inputCol="features", outputCol="h", numHashTables=5, seed=1).fit(data)
    theirs = {}
    for r in model.approxSimilarityJoin(data, data, 1.0, "d").collect():
        a, b = r.datasetA.user_id, r.datasetB.user_id
        if a < b:
            theirs[(a, b)] = 1 - r.d
    ours = {(r.user_1, r.user_2): r.jaccard for r in lsh_similar_pairs(_frame(spark, sets), 1, 5, 1).collect()}
    shared = set(theirs) & set(ours)
    assert shared and all(abs(theirs[p] - ours[p]) < 1e-9 for p in shared)
    exact = len(brute_pairs(sets))
    assert abs(len(ours) - len(theirs)) <= 0.25 * exact


def test_an_isolated_user_is_compared_only_with_those_who_share_a_movie(spark, monkeypatch):
    from tastegraph.operators import similarity
    # Twenty groups of five users with nearly equal sets, and one user who shares a single movie with one group.
    sets = {5 * g + i: {1000 * g + m for m in range(20) if m != i} for g in range(20) for i in range(5)}
    sets[999] = {19, 50_007, 50_077}
    scored, score = [], similarity.score_pairs

    def counted(pairs, *args, **kwargs):
        scored.append(pairs.count())
        return score(pairs, *args, **kwargs)

    monkeypatch.setattr(similarity, "score_pairs", counted)
    got = {(r.user_id, r.neighbor_id) for r in nearest_neighbors(user_movies(_frame(spark, sets), 1), 4).collect()}
    assert {b for a, b in got if a == 999} == {0, 1, 2, 3}
    assert all({b for a, b in got if a == u} == {v for v in range(u // 5 * 5, u // 5 * 5 + 5) if v != u} for u in range(100))
    assert scored[0] <= 200 and all(n <= 10 for n in scored[1:])


def test_scores_do_not_depend_on_the_blocks(spark, monkeypatch):
    movies = user_movies(_frame(spark, _random_sets(seed=23)), 1)
    whole = sorted(map(tuple, exact_pairs(movies).collect()))
    monkeypatch.setattr("tastegraph.operators.similarity.BLOCK_USERS", 3)
    assert sorted(map(tuple, exact_pairs(movies).collect())) == whole


def test_neighbors_can_break_ties_by_id_alone(spark):
    # Users 2 and 3 are equally similar to user 1; user 3 shares more movies.
    sets = {1: {1, 2, 3, 4}, 2: {1, 2}, 3: {1, 2, 3, 4, 5, 6, 7, 8}}
    movies = user_movies(_frame(spark, sets), 1)
    first = lambda **kw: [r.neighbor_id for r in nearest_neighbors(movies, 2, **kw).collect() if (r.user_id, r.rank) == (1, 1)]
    assert first() == [3] and first(shared_first=False) == [2]


def test_band_report_counts_candidates_of_every_layout(spark):
    from tastegraph.operators.similarity import band_recall
    sets = _random_sets(seed=29)
    rows = {(r.bands, r.rows_per_band): r for r in band_recall(user_movies(_frame(spark, sets), 1), 0.5, seed=5).collect()}
    pairs = brute_pairs(sets)
    similar = [j for *_, j in pairs if j >= 0.5]
    assert len(rows) == 12
    for (b, r), row in rows.items():
        expected = lambda js: sum(1 - (1 - j ** r) ** b for j in js)
        assert row.n_similar == len(similar) and abs(row.recall - row.n_found / len(similar)) < 1e-12
        assert abs(row.n_found - expected(similar)) <= 0.3 * len(similar) + 5
        assert abs(row.n_candidates - expected([j for *_, j in pairs])) <= 0.3 * len(pairs) + 5


def test_a_heavy_user_is_not_gathered_to_find_who_is_active(spark):
    from tastegraph.operators.ratings import active_ratings
    from tastegraph.operators.similarity import user_movies
    from tastegraph.operators.splits import split_ratings
    rows = ratings_frame(spark, [(1, m % 7, 3.0) for m in range(600)] + [(2, 1, 3.0)])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for found, n in ((user_movies(rows, 500), 7), (active_ratings(rows, 500), 600), (split_ratings(rows, min_ratings=500), 600)):
            plan = found._jdf.queryExecution().executedPlan().toString()
            assert "BroadcastHashJoin [user_id" in plan
            assert found.count() == n
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def _crowd(n_users=30, seed=37):
    """Users who each have most of a small catalogue, so that every two share movies."""
    rnd = random.Random(seed)
    return {u: set(rnd.sample(range(300), rnd.randint(100, 290))) for u in range(1, n_users + 1)}


def _no_listing(monkeypatch):
    def listed(*args, **kwargs):
        raise AssertionError("pairs were listed before they were compared")

    for name in ("prefix_candidates", "prefix_neighbors", "lsh_candidates"):
        monkeypatch.setattr(f"tastegraph.operators.similarity.{name}", listed)
    monkeypatch.setattr("tastegraph.operators.similarity.BLOCK_USERS", 1)


def test_neighbors_in_a_crowd_are_found_without_listing_pairs(spark, monkeypatch):
    _no_listing(monkeypatch)
    sets = _crowd()
    got = {(r.user_id, r.rank): (r.neighbor_id, r.common_count, r.jaccard) for r in nearest_neighbors(user_movies(_frame(spark, sets), 1), 4).collect()}
    want = {}
    for u in sets:
        mine = sorted((-j, -c, b if a == u else a) for a, b, c, j in brute_pairs(sets) if u in (a, b))[:4]
        want |= {(u, rank): (other, -c, -j) for rank, (j, c, other) in enumerate(mine, 1)}
    assert got == want


def test_best_pairs_in_a_crowd_are_found_without_listing_pairs(spark, monkeypatch):
    sets = _crowd()
    movies = user_movies(_frame(spark, sets), 1)
    candidates = {(r.user_1, r.user_2) for r in lsh_candidates(minhash_signatures(movies, 3, 9)).collect()}
    _no_listing(monkeypatch)
    want = brute_pairs(sets)
    assert [tuple(r) for r in exact_top_pairs(movies, 20).collect()] == want[:20]
    assert [tuple(r) for r in lsh_top_pairs(movies, 20, 3, 9).collect()] == [p for p in want if p[:2] in candidates][:20]


def test_band_report_of_a_crowd_equals_the_candidates_of_each_layout(spark, monkeypatch):
    from tastegraph.operators.similarity import band_recall
    sets = _crowd(20)
    movies = user_movies(_frame(spark, sets), 1)
    hashes = {(r.user_id, r.table_id): r.min_hash for r in minhash_signatures(movies, 40, 5).collect()}
    _no_listing(monkeypatch)
    similar = {(a, b) for a, b, _, j in brute_pairs(sets) if j >= 0.6}
    for row in band_recall(movies, 0.6, (5, 20), (1, 2), 5).collect():
        n = row.rows_per_band
        found = {(a, b) for a, b in itertools.combinations(sorted(sets), 2)
                 if any(all(hashes[a, t] == hashes[b, t] for t in range(i * n, i * n + n)) for i in range(row.bands))}
        assert (row.n_similar, row.n_found, row.n_candidates) == (len(similar), len(similar & found), len(found))
