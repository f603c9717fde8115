"""Keyed catalogue table maintained by merging export updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegraph.sources.keyed import write_keyed


def latest_updates(updates: DataFrame) -> DataFrame:
    """One update per movie id: the line with the greatest (source_file, line_no); null ids dropped."""
    return (
        updates.filter(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(F.max_by(F.struct("title", "genres"), F.struct("source_file", "line_no")).alias("u"))
        .select("movie_id", F.col("u.title").alias("title"), F.col("u.genres").alias("genres"))
    )


def merge_catalog(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert by movie id: updated ids take the winning line's title and genres, others keep theirs."""
    latest = latest_updates(updates).withColumn("_updated", F.lit(True))
    merged = stored.select("movie_id", "title", "genres").join(
        latest.withColumnRenamed("title", "_title").withColumnRenamed("genres", "_genres"),
        on="movie_id", how="full_outer",
    )
    updated = F.coalesce(F.col("_updated"), F.lit(False))
    return merged.select(
        "movie_id",
        F.when(updated, F.col("_title")).otherwise(F.col("title")).alias("title"),
        F.when(updated, F.col("_genres")).otherwise(F.col("genres")).alias("genres"),
        F.when(updated, "updated").otherwise("kept").alias("origin"),
    )


def upsert_catalog(spark: SparkSession, stored: DataFrame, updates: DataFrame, path: str, *,
                   mode: str = "errorifexists") -> DataFrame:
    """Merge ``updates`` into ``stored`` and write the result keyed by movie id at ``path``."""
    return write_keyed(merge_catalog(stored, updates), path, ["movie_id"], mode=mode)
