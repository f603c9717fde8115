"""User segments and similar movies against plain Python, on small tables with heavy users."""

import math
import random

from tastegraph.operators.graph import connected_components
from tastegraph.operators.segments import user_segments
from tastegraph.operators.similarity import user_movies
from tests.test_similarity import _crowd, _frame, _no_listing, _random_sets, brute_pairs


def groups(nodes, links):
    group = {n: n for n in nodes}
    for a, b in links:
        old, new = max(group[a], group[b]), min(group[a], group[b])
        group = {k: new if g == old else g for k, g in group.items()}
    return group


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, None), (200, 200)]
    got = {r.id: r.component_id for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == groups([*range(41), *range(100, 130)], [x for x in links if None not in x and x[0] != x[1]])


def test_segments_equal_brute_force(spark):
    sets = _random_sets(seed=31)
    for t in (0.2, 0.5):
        want = groups(sets, [(a, b) for a, b, _, j in brute_pairs(sets) if j >= t])
        got = {r.user_id: (r.segment_id, r.segment_size) for r in user_segments(user_movies(_frame(spark, sets), 1), t).collect()}
        assert got == {u: (g, list(want.values()).count(g)) for u, g in want.items()}


def test_segments_of_a_crowd_are_found_without_listing_pairs(spark, monkeypatch):
    _no_listing(monkeypatch)
    sets = _crowd()
    want = groups(sets, [(a, b) for a, b, _, j in brute_pairs(sets) if j >= 0.7])
    got = {r.user_id: r.segment_id for r in user_segments(user_movies(_frame(spark, sets), 1), 0.7).collect()}
    assert got == want and 1 < len(set(want.values())) < len(sets)


def _movie_ratings():
    rnd = random.Random(7)
    taste = {m: rnd.choice([1, 2]) for m in range(30)}
    rows = []
    for user in range(60):
        for movie in rnd.sample(range(30), 30 if user == 0 else rnd.randint(5, 25)):
            rating = rnd.choice([0.5, 3.7, 4.0, 5.0, None]) if taste[movie] == 1 else rnd.choice([2.0, 2.5, 3.0])
            rows.append((user, movie, 4.0 if movie == 29 else rating, 1_600_000_000))
            if rnd.random() < 0.1:  # an earlier rating, which no longer counts
                rows.append((user, movie, 1.0, 1_500_000_000))
    return rows
