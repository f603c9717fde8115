"""Heavy-hitter lists for very large rating streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_top_items(rows: DataFrame, n: int = 100, tracked: int = 100_000) -> DataFrame:
    """Top-n movies with estimated counts, ranked by estimate then id.

    Each task keeps a frequent-items sketch of at most ``tracked`` movies, and
    the sketches are merged.  Memory doesn't grow with the input, and an
    estimate is off by at most about 3.5 / ``tracked`` of all rows.
    """
    found = rows.filter(F.col("movie_id").isNotNull()).agg(F.expr(f"approx_top_k(movie_id, {n}, {tracked})").alias("top"))
    order = F.array_sort(F.transform("top", lambda t: F.struct((-t["count"]).alias("c"), t["item"].alias("movie_id"))))
    return found.select(F.posexplode(order).alias("pos", "t")).select(
        (F.col("pos") + 1).cast("int").alias("rank"), F.col("t.movie_id").alias("movie_id"), (-F.col("t.c")).cast("bigint").alias("n_est"))
