"""Cases on small inputs that once went wrong: wide ids, long fields, repeated rows, one heavy user."""

from pyspark.sql import functions as F
from tastegraph.operators import  sketches
from tastegraph.operators.splits import split_ratings
from tests.conftest import ratings_frame


def test_sketch_keeps_its_error_bound(spark):
    rows = spark.range(60_000).select(F.expr("cast(pow(id % 1000, 2) / 1000 as long)").alias("movie_id"))
    true = {r.movie_id: r["count"] for r in rows.groupBy("movie_id").count().collect()}
    got = sketches.approx_top_items(rows, 20).collect()
    assert [r.rank for r in got] == list(range(1, 21))
    assert all(abs(r.n_est - true[r.movie_id]) <= 0.0001 * 60_000 for r in got)


def test_a_heavy_user_stays_split_in_the_final_plan(spark):
    rows = ratings_frame(spark, [(1, m, 3.0, 1_000_000 + 90_000 * m) for m in range(400)] + [(2, m, 3.0) for m in range(20)])
    for order in ("temporal", "random"):
        labelled = split_ratings(rows, order=order, min_ratings=10, hot_rows=100)
        labelled.collect()
        plan = labelled._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
        window = plan[plan.index("row_number()"):]
        assert "BroadcastHashJoin" not in window.split("Exchange")[0]
