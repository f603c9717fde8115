"""Physical-plan checks: pushdown reaches the scan, no Python in hot paths, skew-safe windows."""

from tastegraph import jobs
from tastegraph.operators.splits import split_ratings
from tastegraph.sources.tables import read_ratings


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_split_plan_has_no_python_and_partitions_windows(spark, data_root):
    labelled = split_ratings(read_ratings(spark, f"{data_root}/sf0.001"), min_ratings=20)
    plan = _plan(labelled)
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "Window" in plan and "SinglePartition" not in plan


def test_profile_scan_reads_only_needed_columns(spark, data_root):
    df = jobs.item_popularity(spark, f"{data_root}/sf0.001")
    plan = _plan(df)
    assert "ReadSchema: struct<movie_id:bigint>" in plan
    assert "IsNotNull(movie_id)" in plan


def test_shared_list_metrics_broadcast_the_bounded_list(spark, data_root):
    df = jobs.ranking_metrics_per_user(spark, f"{data_root}/sf0.001")
    assert "BroadcastHashJoin" in _plan(df) or "BroadcastExchange" in _plan(df)
