"""Ratings table operators: working schema, profiles, activity and key resolution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegraph.functions.time import epoch_month, epoch_seconds, epoch_to_ntz
from tastegraph.schema import HALF_STARS, RATINGS_COLUMNS


def normalize_ratings(ratings: DataFrame, *, latest_only: bool = False) -> DataFrame:
    """Working schema: 64-bit ids, double rating, UTC ``timestamp_ntz``; rows without a movie dropped.

    With ``latest_only`` each (user, movie) keeps only its current row
    (see :func:`latest_per_key`), so repeats and re-ratings cannot land in
    both train and test of a later split.
    """
    if latest_only:
        ratings = latest_per_key(ratings)
    return ratings.filter(F.col("movie_id").isNotNull()).select(
        F.col("user_id").cast("bigint").alias("user_id"),
        F.col("movie_id").cast("bigint").alias("movie_id"),
        F.col("rating").cast("double").alias("rating"),
        epoch_to_ntz("rated_epoch").alias("ts"),
    )


def ratings_profile(ratings: DataFrame) -> DataFrame:
    """One row: row, user and movie counts, highest movie id, null counts and exact repeats."""
    distinct_rows = ratings.select(*RATINGS_COLUMNS).distinct().agg(F.count(F.lit(1)).alias("n_distinct"))
    profile = ratings.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("movie_id").alias("n_movies"),
        F.max("movie_id").alias("max_movie_id"),
        F.count_if(F.col("movie_id").isNull()).alias("n_null_movie"),
        F.count_if(F.col("rating").isNull()).alias("n_null_rating"),
        F.count_if(F.col("rated_epoch").isNull()).alias("n_null_epoch"),
    )
    return profile.select(
        "n_rows", "n_users", "n_movies", "max_movie_id", "n_null_movie", "n_null_rating", "n_null_epoch",
        (F.col("n_rows") - distinct_rows.scalar()).cast("bigint").alias("n_repeated"),
    )


def user_counts(ratings: DataFrame) -> DataFrame:
    """Rows per user, every row counting."""
    return ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_ratings"))


# From this threshold on, active users are a small table: at most one per so many rows.
FEW_FROM_RATINGS = 500


def beside_ratings(users: DataFrame, min_ratings: int) -> DataFrame:
    """``users`` with at least ``min_ratings`` rows, to be joined with those rows.

    If they can only be few, they are sent to the ratings.  Dealing the ratings
    out by user instead would put all rows of a very heavy user in one task.
    """
    return F.broadcast(users) if min_ratings >= FEW_FROM_RATINGS else users


def active_users(ratings: DataFrame, min_ratings: int = 500) -> DataFrame:
    """Users with at least ``min_ratings`` rows (inclusive), with their row counts."""
    return user_counts(ratings).filter(F.col("n_ratings") >= F.lit(min_ratings))


def active_ratings(ratings: DataFrame, min_ratings: int = 500) -> DataFrame:
    """Rows of active users, unchanged; a semi join, so repeats stay repeated."""
    active = active_users(ratings, min_ratings).select("user_id")
    return ratings.join(beside_ratings(active, min_ratings), on="user_id", how="left_semi")


# Candidate activity thresholds for the coverage report: the documented 500 and 2500 among round steps.
COVERAGE_THRESHOLDS = [1, 5, 10, 20, 50, 100, 200, 500, 1000, 2500, 5000, 10000]


def activity_threshold_coverage(ratings: DataFrame, thresholds: list[int] | None = None) -> DataFrame:
    """Users and rows kept at each candidate activity threshold, and their share of all rows.

    One pass over the per-user counts with a conditional sum per threshold,
    then one output row per threshold; no fan-out of users.
    """
    steps = sorted(set(thresholds or COVERAGE_THRESHOLDS))
    counts = user_counts(ratings)
    aggs = [F.sum(F.col("n_ratings")).alias("total")]
    for t in steps:
        kept = F.col("n_ratings") >= F.lit(t)
        aggs.append(F.count_if(kept).alias(f"u{t}"))
        aggs.append(F.coalesce(F.sum(F.when(kept, F.col("n_ratings"))), F.lit(0)).alias(f"r{t}"))
    row = counts.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(t).cast("bigint").alias("min_ratings"), F.col(f"u{t}").cast("bigint").alias("n_users"),
                              F.col(f"r{t}").cast("bigint").alias("n_rows")) for t in steps])
    return row.select("total", F.inline(rows)).select(
        "min_ratings", "n_users", "n_rows", F.try_divide(F.col("n_rows").cast("double"), F.col("total")).alias("row_share"))


def user_item_sets(ratings: DataFrame, min_ratings: int = 1) -> DataFrame:
    """Sorted distinct non-null movie ids of each qualifying user.

    ``collect_set`` removes duplicates map-side, so a heavy user's repeats
    never travel; the array is bounded by the catalogue, not by the rows.
    """
    rows = ratings if min_ratings <= 1 else active_ratings(ratings, min_ratings)
    return (
        rows.filter(F.col("movie_id").isNotNull())
        .groupBy("user_id")
        .agg(F.array_sort(F.collect_set("movie_id")).alias("items"))
        .select("user_id", F.size("items").alias("n_items"), "items")
    )


def latest_per_key(ratings: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """One current row per (user, movie): latest rated_epoch, then received_at, then larger rating.

    Columns named in ``within`` join the key.

    ``max`` over a struct orders nulls lowest, which is the tie rule; the
    aggregate is partial, so a key re-rated many times is reduced map-side.
    """
    return (
        ratings.filter(F.col("movie_id").isNotNull())
        .groupBy("user_id", "movie_id", *within)
        .agg(
            F.max(F.struct("rated_epoch", "received_at", "rating")).alias("latest"),
            F.count(F.lit(1)).alias("n_versions"),
        )
        .select(
            "user_id", "movie_id",
            F.col("latest.rating").alias("rating"),
            F.col("latest.rated_epoch").alias("rated_epoch"),
            F.col("latest.received_at").alias("received_at"),
            "n_versions", *within,
        )
    )


def duplicate_rows(ratings: DataFrame) -> DataFrame:
    """Rows occurring more than once (all five columns equal, null equal to null), with copy counts."""
    return (
        ratings.groupBy(*RATINGS_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def is_half_star(rating: str = "rating") -> F.Column:
    """True when the rating is one of 0.5, 1.0, ..., 5.0."""
    return F.col(rating).cast("double").isin(HALF_STARS)


def quarantine_reason(ratings: DataFrame) -> DataFrame:
    """Label each row with the first validation rule it breaks, or null when valid."""
    epoch = F.col("rated_epoch")
    reason = (
        F.when(F.col("movie_id").isNull(), "missing_movie")
        .when(F.col("rating").isNull(), "missing_rating")
        .when(~is_half_star(), "bad_rating")
        .when(epoch.isNull(), "missing_time")
        .when((epoch < 1) | (epoch > epoch_seconds("received_at")), "bad_time")
    )
    return ratings.withColumn("reason", reason)


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """Rows and distinct users per rating value, nulls and off-scale values included."""
    return ratings.groupBy("rating").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("user_id").alias("n_users")
    )


def movie_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per movie: rows, distinct raters, mean and population spread of non-null ratings."""
    r = F.col("rating").cast("double")
    return (
        ratings.filter(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(
            F.count(F.lit(1)).alias("n_ratings"),
            F.count_distinct("user_id").alias("n_users"),
            F.avg(r).alias("avg_rating"),
            F.stddev_pop(r).alias("stddev_rating"),
        )
    )


def user_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per user: rows, distinct movies, mean rating, first and last rating time as stored."""
    return ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("movie_id").alias("n_movies"),
        F.avg(F.col("rating").cast("double")).alias("avg_rating"),
        F.min("rated_epoch").alias("first_epoch"),
        F.max("rated_epoch").alias("last_epoch"),
    )


def ratings_by_month(ratings: DataFrame) -> DataFrame:
    """Per UTC month of rating time: rows, users, mean rating; unusable times share a null month."""
    return (
        ratings.withColumn("month", epoch_month("rated_epoch"))
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("n_ratings"),
            F.count_distinct("user_id").alias("n_users"),
            F.avg(F.col("rating").cast("double")).alias("avg_rating"),
        )
    )


# Delay bands between rating time and receipt, in seconds, checked in order.
LAG_BANDS = [("under_1m", 60), ("under_1h", 3600), ("under_1d", 86400), ("under_30d", 2592000)]


def arrival_lag_profile(ratings: DataFrame) -> DataFrame:
    """Rows and users per band of delay between rated_epoch and received_at."""
    lag = epoch_seconds("received_at") - F.col("rated_epoch")
    band = F.when(F.col("rated_epoch").isNull(), "unknown").when(lag < 0, "negative")
    for name, limit in LAG_BANDS:
        band = band.when(lag < limit, name)
    band = band.otherwise("later")
    return (
        ratings.withColumn("band", band)
        .groupBy("band")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("user_id").alias("n_users"))
    )


# Equivalent SQL (DuckDB dialect, tables as views) stating what the operators above return
# on the landed tables with the jobs' defaults.

RATINGS_NORMALIZE_SQL = """
SELECT user_id, movie_id, CAST(rating AS DOUBLE) AS rating,
       TIMESTAMP '1970-01-01 00:00:00' + to_seconds(rated_epoch) AS ts
FROM ratings WHERE movie_id IS NOT NULL
"""

RATINGS_PROFILE_SQL = """
SELECT count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       max(movie_id) AS max_movie_id,
       count(*) FILTER (WHERE movie_id IS NULL) AS n_null_movie,
       count(*) FILTER (WHERE rating IS NULL) AS n_null_rating,
       count(*) FILTER (WHERE rated_epoch IS NULL) AS n_null_epoch,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings)) AS n_repeated
FROM ratings
"""

ACTIVE_USERS_SQL = """
SELECT user_id, count(*) AS n_ratings FROM ratings GROUP BY user_id HAVING count(*) >= 500
"""

ACTIVE_RATINGS_SQL = """
SELECT * FROM ratings
WHERE user_id IN (SELECT user_id FROM ratings GROUP BY user_id HAVING count(*) >= 500)
"""

USER_ITEM_SETS_SQL = """
SELECT user_id, CAST(count(DISTINCT movie_id) AS INTEGER) AS n_items,
       list_sort(list(DISTINCT movie_id)) AS items
FROM ratings WHERE movie_id IS NOT NULL GROUP BY user_id
"""

LATEST_PER_KEY_SQL = """
SELECT user_id, movie_id, rating, rated_epoch, received_at, n_versions FROM (
  SELECT *, count(*) OVER (PARTITION BY user_id, movie_id) AS n_versions,
         row_number() OVER (PARTITION BY user_id, movie_id
                            ORDER BY rated_epoch DESC NULLS LAST, received_at DESC, rating DESC NULLS LAST) AS rn
  FROM ratings WHERE movie_id IS NOT NULL)
WHERE rn = 1
"""

QUARANTINE_SQL = """
SELECT *, CASE
    WHEN movie_id IS NULL THEN 'missing_movie'
    WHEN rating IS NULL THEN 'missing_rating'
    WHEN CAST(rating AS DOUBLE) NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) THEN 'bad_rating'
    WHEN rated_epoch IS NULL THEN 'missing_time'
    WHEN rated_epoch < 1 OR rated_epoch > CAST(floor(epoch(received_at)) AS BIGINT) THEN 'bad_time'
  END AS reason
FROM ratings
"""

DUPLICATES_SQL = """
SELECT user_id, movie_id, rating, rated_epoch, received_at, count(*) AS copies
FROM ratings GROUP BY ALL HAVING count(*) > 1
"""

RATING_HISTOGRAM_SQL = """
SELECT rating, count(*) AS n_rows, count(DISTINCT user_id) AS n_users FROM ratings GROUP BY rating
"""

MOVIE_RATING_STATS_SQL = """
SELECT movie_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       avg(CAST(rating AS DOUBLE)) AS avg_rating, stddev_pop(CAST(rating AS DOUBLE)) AS stddev_rating
FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id
"""

USER_RATING_STATS_SQL = """
SELECT user_id, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies,
       avg(CAST(rating AS DOUBLE)) AS avg_rating, min(rated_epoch) AS first_epoch, max(rated_epoch) AS last_epoch
FROM ratings GROUP BY user_id
"""

RATINGS_BY_MONTH_SQL = """
SELECT CASE WHEN rated_epoch BETWEEN 0 AND 2147483647
            THEN strftime(make_timestamp(rated_epoch * 1000000), '%Y-%m') END AS month,
       count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, avg(CAST(rating AS DOUBLE)) AS avg_rating
FROM ratings GROUP BY 1
"""

ARRIVAL_LAG_SQL = """
WITH l AS (SELECT user_id, rated_epoch, CAST(floor(epoch(received_at)) AS BIGINT) - rated_epoch AS lag FROM ratings)
SELECT CASE WHEN rated_epoch IS NULL THEN 'unknown' WHEN lag < 0 THEN 'negative'
            WHEN lag < 60 THEN 'under_1m' WHEN lag < 3600 THEN 'under_1h' WHEN lag < 86400 THEN 'under_1d'
            WHEN lag < 2592000 THEN 'under_30d' ELSE 'later' END AS band,
       count(*) AS n_rows, count(DISTINCT user_id) AS n_users
FROM l GROUP BY 1
"""

ACTIVITY_THRESHOLD_COVERAGE_SQL = """
WITH c AS (SELECT user_id, count(*) AS n FROM ratings GROUP BY user_id),
t AS (SELECT unnest([1, 5, 10, 20, 50, 100, 200, 500, 1000, 2500, 5000, 10000]) AS min_ratings)
SELECT CAST(t.min_ratings AS BIGINT) AS min_ratings, count(c.user_id) AS n_users, coalesce(sum(c.n), 0) AS n_rows,
       coalesce(sum(c.n), 0) / (SELECT sum(n) FROM c) AS row_share
FROM t LEFT JOIN c ON c.n >= t.min_ratings GROUP BY t.min_ratings
"""
