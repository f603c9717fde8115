import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tastegraph.sources.tables import read_if_present
from tastegraph.streaming import  merge
from tests.conftest import ratings_frame


def _arrivals(spark, data_dir, folder, batches=4):
    ratings = spark.read.parquet(f"{data_dir}/ratings.parquet")
    ordered = ratings.withColumn("b", F.ntile(batches).over(Window.orderBy("received_at", "user_id", "movie_id")))
    paths = []
    for b in range(1, batches + 1):
        path = os.path.join(folder, f"batch-{b}")
        ordered.filter(F.col("b") == b).drop("b").coalesce(1).write.parquet(path)
        paths.append(path)
    return ratings, paths


def _land(paths, landing):
    os.makedirs(landing, exist_ok=True)
    for p in paths:
        for name in sorted(os.listdir(p)):
            if name.startswith("part-"):
                os.rename(os.path.join(p, name), os.path.join(landing, f"{os.path.basename(p)}-{name}"))


def test_incremental_merge_resumes_to_the_same_table(spark, data_root, scratch):
    ratings = spark.read.parquet(f"{data_root}/sf0.001/ratings.parquet")
    state = os.path.join(scratch, "state")
    merge.merge_daily(spark, ratings, state, days_per_commit=500, max_commits=1, compact_every=3)
    merge.merge_daily(spark, ratings, state, days_per_commit=500, max_commits=4, compact_every=3)
    resumed = merge.merge_daily(spark, ratings, state, days_per_commit=500, compact_every=3)
    one_shot = merge.merge_daily(spark, ratings, os.path.join(scratch, "other"), days_per_commit=100000)
    again = merge.merge_daily(spark, ratings, state, days_per_commit=500, compact_every=3)
    for other in (one_shot, again):
        assert resumed.exceptAll(other).count() == 0 and other.exceptAll(resumed).count() == 0
    assert resumed.count() == resumed.select("user_id", "movie_id").distinct().count()


def test_merge_applies_days_that_arrive_later(spark, scratch):
    state = os.path.join(scratch, "state")
    day = 86400
    rows = [(1, 1, 3.0, 100 * day), (1, 1, 4.0, 101 * day), (2, 1, 5.0, 101 * day)]
    merge.merge_daily(spark, ratings_frame(spark, rows), state)
    later = [*rows, (1, 1, 2.0, 102 * day), (3, 9, 1.0, 103 * day)]
    got = {(r.user_id, r.movie_id, r.rating) for r in merge.merge_daily(spark, ratings_frame(spark, later), state).collect()}
    assert got == {(1, 1, 2.0), (2, 1, 5.0), (3, 9, 1.0)}
    applied = spark.read.parquet(f"{state}/applied")
    assert sorted((str(r.batch_date), r.v) for r in applied.collect()) == [
        ("1970-04-12", 1), ("1970-04-13", 1), ("1970-04-14", 2), ("1970-04-15", 2)]


def test_unreadable_state_is_an_error_not_an_empty_state(spark, scratch):
    assert read_if_present(spark, os.path.join(scratch, "none"), "v long") is None
    broken = os.path.join(scratch, "broken.parquet")
    with open(broken, "w") as file:
        file.write("no parquet")
    with pytest.raises(Exception):
        read_if_present(spark, broken, "v long").count()
