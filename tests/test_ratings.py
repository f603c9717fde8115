import datetime as dt

from pyspark.sql import functions as F

from tastegraph.operators import ratings as rops
from tests.conftest import RATINGS_SCHEMA, ratings_frame

T0 = dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc)


def test_latest_per_key_tie_rules(spark):
    rows = [(1, 5, 2.0, 100, T0), (1, 5, 4.0, 200, T0), (1, 5, 1.0, None, T0),
            (2, 5, 3.0, 100, T0), (2, 5, 4.0, 100, T0 + dt.timedelta(hours=1)),
            (3, 5, None, 100, T0), (3, 5, 1.0, 100, T0), (4, None, 1.0, 1, T0)]
    df = spark.createDataFrame(rows, RATINGS_SCHEMA)
    got = {(r.user_id, r.movie_id): (r.rating, r.rated_epoch, r.n_versions) for r in rops.latest_per_key(df).collect()}
    assert got == {(1, 5): (4.0, 200, 3), (2, 5): (4.0, 100, 2), (3, 5): (1.0, 100, 2)}


def test_quarantine_reason_order(spark):
    rows = [(1, None, None, None, T0), (1, 2, None, 5, T0), (1, 2, 3.7, None, T0), (1, 2, 3.5, None, T0),
            (1, 2, 3.5, 0, T0), (1, 2, 3.5, int(T0.timestamp()) + 1, T0), (1, 2, 3.5, 100, T0)]
    got = [r.reason for r in rops.quarantine_reason(spark.createDataFrame(rows, RATINGS_SCHEMA)).collect()]
    assert got == ["missing_movie", "missing_rating", "bad_rating", "missing_time", "bad_time", "bad_time", None]


def test_normalized_time_does_not_follow_the_session_zone(spark):
    df = ratings_frame(spark, [(1, 2, 3.0, 0), (1, 3, 3.0, None), (1, None, 3.0, 5)])
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = [r.ts for r in rops.normalize_ratings(df).orderBy("movie_id").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [dt.datetime(1970, 1, 1), None]


def test_profile_counts_repeats_and_nulls(spark):
    rows = [(1, 2, 3.0, 5, T0), (1, 2, 3.0, 5, T0), (1, None, None, None, T0), (2, 9, 1.0, 6, T0)]
    r = rops.ratings_profile(spark.createDataFrame(rows, RATINGS_SCHEMA)).first()
    assert tuple(r) == (4, 2, 2, 9, 1, 1, 1, 1)


def test_month_and_lag_bands(spark):
    rows = [(1, 1, 3.0, 0, T0), (1, 2, 3.0, None, T0), (1, 3, 3.0, 1_700_000_000_000, T0),
            (2, 4, 3.0, int(T0.timestamp()) - 30, T0), (2, 5, 3.0, int(T0.timestamp()) + 5, T0)]
    df = spark.createDataFrame(rows, RATINGS_SCHEMA)
    months = {r.month: r.n_ratings for r in rops.ratings_by_month(df).collect()}
    assert months == {"1970-01": 1, None: 2, "2020-12": 1, "2021-01": 1}
    bands = {r.band: r.n_rows for r in rops.arrival_lag_profile(df).collect()}
    assert bands == {"unknown": 1, "negative": 2, "under_1m": 1, "later": 1}


def test_duplicates_compare_nulls_as_equal(spark):
    rows = [(1, None, 3.0, 5, T0), (1, None, 3.0, 5, T0), (1, 2, 3.0, 5, T0), (1, 2, 3.5, 5, T0)]
    got = [tuple(r) for r in rops.duplicate_rows(spark.createDataFrame(rows, RATINGS_SCHEMA)).collect()]
    assert [(g[0], g[1], g[-1]) for g in got] == [(1, None, 2)]


def test_threshold_coverage_counts_users_and_rows(spark):
    df = ratings_frame(spark, [(1, m, 3.0) for m in range(6)] + [(2, 1, 3.0), (2, 1, 3.0)] + [(3, None, None)])
    got = {r.min_ratings: (r.n_users, r.n_rows, r.row_share)
           for r in rops.activity_threshold_coverage(df, [1, 2, 5, 7]).collect()}
    assert got == {1: (3, 9, 1.0), 2: (2, 8, 8 / 9), 5: (1, 6, 6 / 9), 7: (0, 0, 0.0)}
