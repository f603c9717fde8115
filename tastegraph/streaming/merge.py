"""Restartable upserts of daily arrival batches into a keyed current-ratings table.

The table is kept merge-on-read, so a commit writes only its own batch:

* ``deltas/v=N``  the batch's rows, one latest row per key and arrival date;
* ``applied/v=N`` the arrival dates commit N applied; its presence is what
  makes commit N count, and it is written after the deltas;
* ``base/v=N`` with ``base_done/v=N``  an optional compaction of everything
  up to commit N into one keyed table.

The current table is the latest row per key over the newest complete base
and the committed deltas after it.  Keeping the latest row is associative,
commutative and idempotent, so several days may share a commit, a replayed
commit changes nothing, and a stop at any point resumes from the last
commit.  Each commit costs the size of its batch, not of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegraph.functions.time import epoch_date, epoch_seconds
from tastegraph.operators.ratings import latest_per_key
from tastegraph.schema import RATINGS_COLUMNS, RATINGS_SCHEMA
from tastegraph.sources.tables import read_if_present

APPLIED_SCHEMA = "batch_date date, v long"


def arrival_date(ratings: DataFrame) -> DataFrame:
    """Rows with a movie, labelled with the UTC date they arrived."""
    return ratings.filter(F.col("movie_id").isNotNull()).withColumn("batch_date", epoch_date(epoch_seconds("received_at")))


def _latest(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows).select(*RATINGS_COLUMNS)


def current_table(spark: SparkSession, state: str) -> DataFrame:
    """The current-ratings table: newest compacted base plus the committed deltas after it."""
    applied = read_if_present(spark, f"{state}/applied", APPLIED_SCHEMA)
    if applied is None:
        return spark.createDataFrame([], RATINGS_SCHEMA)
    last = applied.agg(F.max("v")).first()[0]
    done = read_if_present(spark, f"{state}/base_done", "done long, v long")
    base_version = 0
    if done is not None:
        base_version = done.filter(F.col("v") <= last).agg(F.max("v")).first()[0] or 0
    parts = []
    if base_version:
        parts.append(spark.read.schema(RATINGS_SCHEMA).parquet(f"{state}/base/v={base_version}"))
    deltas = spark.read.parquet(f"{state}/deltas").filter((F.col("v") > base_version) & (F.col("v") <= last))
    parts.append(deltas.select(*RATINGS_COLUMNS))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return _latest(rows)


def merge_daily(spark: SparkSession, ratings: DataFrame, state: str, *, days_per_commit: int = 366,
                max_commits: int | None = None, compact_every: int = 16) -> DataFrame:
    """Apply the arrival days of ``ratings`` that weren't applied before; return the current table.

    Every day is a batch with a record of its own.  One
    commit writes ``days_per_commit`` of them, in date order, so a long
    backlog needs few passes over the input.  A later call with newer days
    applies just those.  A day is applied once: pass it when it is complete.
    ``max_commits`` stops early, as a stopped job would; calling again resumes.
    Every ``compact_every`` commits the table is compacted into a new base.
    """
    rows = arrival_date(ratings)
    applied = read_if_present(spark, f"{state}/applied", APPLIED_SCHEMA)
    version = 0 if applied is None else (applied.agg(F.max("v")).first()[0] or 0)
    pending = rows.select("batch_date").distinct()
    if applied is not None:
        pending = pending.join(applied.select("batch_date"), on="batch_date", how="left_anti")
    days = [r[0] for r in pending.orderBy("batch_date").collect()]
    commits = 0
    for start in range(0, len(days), days_per_commit):
        if max_commits is not None and commits >= max_commits:
            break
        chunk = spark.createDataFrame([(d,) for d in days[start:start + days_per_commit]], "batch_date date")
        version += 1
        batch = rows.join(F.broadcast(chunk), "batch_date", "left_semi")
        latest_per_key(batch, ["batch_date"]).select(*RATINGS_COLUMNS, "batch_date") \
            .write.mode("overwrite").parquet(f"{state}/deltas/v={version}")
        chunk.write.mode("overwrite").parquet(f"{state}/applied/v={version}")
        commits += 1
        if version % compact_every == 0:
            current_table(spark, state).write.mode("overwrite").parquet(f"{state}/base/v={version}")
            spark.createDataFrame([(version,)], "done long").write.mode("overwrite").parquet(f"{state}/base_done/v={version}")
    return current_table(spark, state)


# Equivalent SQL (DuckDB dialect): the table after every daily batch is the latest row per key.
CURRENT_RATINGS_SQL = """
SELECT user_id, movie_id, rating, rated_epoch, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                               ORDER BY rated_epoch DESC NULLS LAST, received_at DESC, rating DESC NULLS LAST) AS rn
  FROM ratings WHERE movie_id IS NOT NULL)
WHERE rn = 1
"""
