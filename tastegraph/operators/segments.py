"""Groups of users with a shared taste."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegraph.operators.graph import connected_components
from tastegraph.operators.similarity import movie_sets, pairs_at_least, ranked_movies
from tastegraph.session import stored


def user_segments(movies: DataFrame, min_similarity: float = 0.5) -> DataFrame:
    """Users who reach each other over links between similar users, with the size of their group.

    ``movies`` holds distinct ``(user_id, movie_id)``.  Two users are linked if
    the Jaccard similarity of their movies is at least ``min_similarity``, which
    must be above 0; prefix filtering finds every such pair.  Returns one row per
    user: ``segment_id``, the smallest user_id of the group, and ``segment_size``.
    """
    if min_similarity <= 0:
        raise ValueError("min_similarity must be above 0")
    movies = stored(movies)
    links = pairs_at_least(ranked_movies(movies), movie_sets(movies), min_similarity)
    found = stored(connected_components(links.select(F.col("user_1").alias("a"), F.col("user_2").alias("b"))))
    users = movies.select("user_id").distinct().join(found.withColumnRenamed("id", "user_id"), on="user_id", how="left").select(
        "user_id", F.coalesce("component_id", "user_id").alias("segment_id"))
    sizes = users.groupBy("segment_id").agg(F.count(F.lit(1)).alias("segment_size"))
    return users.join(sizes, on="segment_id", how="inner").select("user_id", "segment_id", "segment_size")
