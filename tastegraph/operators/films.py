"""Films that the catalogue lists under several ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegraph.functions.text import fold_tag, title_and_year
from tastegraph.operators.popularity import item_popularity


def duplicate_films(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Ids to replace, as ``(former_id, movie_id)``.

    Movies with a year in their titles are the same film if the whole titles
    agree but for case, white space and how accents are composed.  The id with
    most ratings stays, the smaller one on ties.
    """
    _, year = title_and_year("title")
    titled = movies.filter(year.isNotNull()).select("movie_id", fold_tag("title").alias("film"))
    counted = titled.join(item_popularity(ratings), on="movie_id", how="left").withColumn("n_ratings", F.coalesce("n_ratings", F.lit(0)))
    kept = counted.groupBy("film").agg(F.max_by("movie_id", F.struct("n_ratings", -F.col("movie_id"))).alias("kept_id"), F.count(F.lit(1)).alias("n"))
    return titled.join(kept.filter(F.col("n") > 1), on="film", how="inner").filter(F.col("movie_id") != F.col("kept_id")).select(
        F.col("movie_id").alias("former_id"), F.col("kept_id").alias("movie_id"))


def merge_films(ratings: DataFrame, moved: DataFrame) -> DataFrame:
    """Each user's current rating of each film, and ``n_ids``, the former ids it was rated under.

    ``moved`` holds ``(former_id, movie_id)``; other ids stay as they are.  The
    current rating is the latest, as in :func:`~tastegraph.operators.ratings.latest_per_key`.
    """
    rows = ratings.filter(F.col("movie_id").isNotNull()).withColumnRenamed("movie_id", "former_id")
    renamed = rows.join(moved, on="former_id", how="left").withColumn("movie_id", F.coalesce("movie_id", "former_id"))
    return renamed.groupBy("user_id", "movie_id").agg(
        F.max(F.struct("rated_epoch", "received_at", "rating")).alias("latest"), F.size(F.collect_set("former_id")).cast("bigint").alias("n_ids")
    ).select("user_id", "movie_id", "latest.rating", "latest.rated_epoch", "latest.received_at", "n_ids")


# Equivalent SQL (DuckDB dialect, tables as views).
MERGED_FILMS_SQL = r"""
WITH t AS (SELECT movie_id, trim(regexp_replace(lower(nfc_normalize(title)), '\s+', ' ', 'g')) AS film FROM movies
           WHERE regexp_matches(trim(title), '\(\d{4}(-\d{4})?\)$')),
c AS (SELECT movie_id, film, (SELECT count(*) FROM ratings r WHERE r.movie_id = t.movie_id) AS n FROM t),
k AS (SELECT movie_id, first_value(movie_id) OVER (PARTITION BY film ORDER BY n DESC, movie_id) AS kept_id FROM c),
r AS (SELECT r.*, coalesce(kept_id, r.movie_id) AS film_id FROM ratings r LEFT JOIN k USING (movie_id) WHERE r.movie_id IS NOT NULL),
n AS (SELECT user_id, film_id, count(DISTINCT movie_id) AS n_ids FROM r GROUP BY ALL)
SELECT user_id, film_id AS movie_id, rating, rated_epoch, received_at, n_ids FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, film_id ORDER BY rated_epoch DESC NULLS LAST, received_at DESC, rating DESC NULLS LAST) AS i FROM r)
JOIN n USING (user_id, film_id) WHERE i = 1
"""
