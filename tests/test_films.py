"""Merged films and per-file conversion, with expected rows written by hand."""

import os

import pytest

from tastegraph.operators.films import duplicate_films, merge_films
from tests.conftest import ratings_frame


def test_films_listed_twice_keep_the_id_with_most_ratings(spark):
    movies = spark.createDataFrame(
        [(1, "Caf\u00e9  Noir (1995)"), (2, " cafe\u0301 noir (1995) "), (3, "Caf\u00e9 Noir (1996)"), (4, "Twin"), (5, "twin"), (6, "Pair (2001)"), (7, "PAIR (2001)")],
        "movie_id long, title string")
    ratings = ratings_frame(spark, [(1, 1, 3.0, 100), (1, 2, 4.0, 200), (2, 2, 5.0, 50), (3, 4, 1.0, 9), (3, 7, None, 9), (3, 6, 2.0, 8), (3, 99, 2.0, 1), (3, None, 2.0, 1)])
    moved = duplicate_films(ratings, movies)
    assert sorted(map(tuple, moved.collect())) == [(1, 2), (7, 6)]
    got = sorted((r.user_id, r.movie_id, r.rating, r.rated_epoch, r.n_ids) for r in merge_films(ratings, moved).collect())
    assert got == [(1, 2, 4.0, 200, 2), (2, 2, 5.0, 50, 1), (3, 4, 1.0, 9, 1), (3, 6, None, 9, 2), (3, 99, 2.0, 1, 1)]
