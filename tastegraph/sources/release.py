"""An anonymised public release of the rating data as four CSV files."""

from __future__ import annotations

import secrets
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegraph.operators.ranking import dense_index
from tastegraph.operators.ratings import latest_per_key, quarantine_reason
from tastegraph.session import stored

# Released files: their header, and how the rows read back.
FILES = {
    "ratings": (["userId", "movieId", "rating", "timestamp"], "user_id bigint, movie_id bigint, rating float, timestamp bigint"),
    "tags": (["userId", "movieId", "tag", "timestamp"], "user_id bigint, movie_id bigint, tag string, timestamp bigint"),
    "movies": (["movieId", "title", "genres"], "movie_id bigint, title string, genres string"),
    "links": (["movieId", "imdbId", "tmdbId"], "movie_id bigint, imdb_id string, tmdb_id bigint"),
}
# Text keeps its spaces, and quotes inside it are doubled.
TEXT_OPTIONS = {"encoding": "UTF-8", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
RELEASE_SCHEMA = ("file string, user_id bigint, movie_id bigint, rating float, tag string, timestamp bigint, "
                  "title string, genres string, imdb_id string, tmdb_id bigint")

_PART = "_tg_part"


def random_ids(users: DataFrame) -> DataFrame:
    """``(user_id, new_id)``: a random number from 1 to the number of users for each of them.

    Users are numbered in the order of a hash with a secret key that is made
    for this call and kept nowhere, so ids can't be worked out again, yet a task
    that Spark repeats gives the same ones.
    """
    digest = F.sha2(F.concat(F.lit(secrets.token_hex(32)), F.col("user_id").cast("string")), 256)
    keyed = users.select("user_id", F.conv(F.substring(digest, 1, 13), 16, 10).cast("bigint").alias("_tg_key"))
    numbered = dense_index(keyed, "user_id", F.col("_tg_key"), shift=42)
    return stored(numbered.select("user_id", (F.col("idx") + F.lit(1)).alias("new_id")))


def _write(rows: DataFrame, order: list[str], path: str, name: str, mode: str) -> None:
    """One CSV file in parts: the first begins with the header, and joined in order of name they are the file."""
    names, _ = FILES[name]
    header = rows.sparkSession.range(1).select(F.lit(0).alias(_PART), *[F.lit(None).cast(t).alias(c) for c, t in rows.dtypes])
    text = [F.when(F.col(_PART) == F.lit(0), F.lit(title)).otherwise(F.col(c).cast("string")).alias(title) for c, title in zip(rows.columns, names)]
    rows.select(F.lit(1).alias(_PART), "*").unionByName(header).orderBy(_PART, *order).select(*text).write.mode(mode).options(
        **TEXT_OPTIONS, header="false").csv(f"{path}/{name}.csv")


def read_release(spark: SparkSession, path: str, name: str) -> DataFrame:
    """One file of a release; empty text stays apart from null."""
    # A null is an empty field without quotes.  The reader turns that into this word, which no text can hold by chance.
    options = {**TEXT_OPTIONS, "header": "false", "multiLine": "true", "nullValue": uuid.uuid4().hex, "emptyValue": ""}
    # Only the header has no number for the movie.
    return spark.read.options(**options).schema(FILES[name][1]).csv(f"{path}/{name}.csv").filter(F.col("movie_id").isNotNull())


def publish_release(ratings: DataFrame, tags: DataFrame, movies: DataFrame, links: DataFrame, path: str,
                    min_ratings: int = 20, *, mode: str = "errorifexists") -> DataFrame:
    """Write ``ratings.csv``, ``tags.csv``, ``movies.csv`` and ``links.csv`` under ``path``; return all their records.

    Released are users with at least ``min_ratings`` catalogue movies that they
    gave a valid rating, the current one of each; their complete tags on
    catalogue movies, repeats once; and every movie that these name.  Users get
    random new ids, the same in both files.  Each ``.csv`` is a folder of parts
    that joined in order of name are one file with one header row.
    """
    spark = ratings.sparkSession
    catalogued = movies.select("movie_id")
    valid = quarantine_reason(ratings).filter(F.col("reason").isNull()).join(catalogued, on="movie_id", how="left_semi")
    current = latest_per_key(valid)
    users = random_ids(current.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= F.lit(min_ratings)).select("user_id"))
    released = current.join(users, on="user_id", how="inner").select(F.col("new_id").alias("user_id"), "movie_id", "rating", "rated_epoch")
    _write(released, ["user_id", "movie_id"], path, "ratings", mode)
    tagged = (
        tags.filter(F.col("tag").isNotNull() & F.col("tag_epoch").isNotNull()).select("user_id", "movie_id", "tag", "tag_epoch").distinct()
        .join(catalogued, on="movie_id", how="left_semi").join(users, on="user_id", how="inner")
        .select(F.col("new_id").alias("user_id"), "movie_id", "tag", "tag_epoch")
    )
    _write(tagged, ["user_id", "movie_id", "tag_epoch", "tag"], path, "tags", mode)
    # What was written decides which movies are needed, so that the ids of all files agree.
    named = read_release(spark, path, "ratings").select("movie_id").union(read_release(spark, path, "tags").select("movie_id")).distinct()
    _write(movies.join(named, on="movie_id", how="left_semi").select("movie_id", "title", "genres"), ["movie_id"], path, "movies", mode)
    _write(links.join(named, on="movie_id", how="left_semi").select("movie_id", "imdb_id", "tmdb_id"), ["movie_id"], path, "links", mode)
    records = spark.createDataFrame([], RELEASE_SCHEMA)
    for name in FILES:
        records = records.unionByName(read_release(spark, path, name).withColumn("file", F.lit(name)), allowMissingColumns=True)
    return records
