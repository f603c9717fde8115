"""Jobs on the smallest landed tables: laws that hold whatever the data."""

import pytest

from tastegraph import jobs
from tastegraph.operators.splits import split_ratings
from tastegraph.sources.tables import read_ratings


@pytest.fixture(scope="module")
def small_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_written_temporal_split_passes_its_integrity_checks(spark, data_root, folder):
    checks = {r.check_name: r.n for r in jobs.split_integrity_check(spark, f"{data_root}/{folder}").collect()}
    assert checks["active_rows"] == checks["labelled_rows"]
    assert all(checks[k] == 0 for k in ("missing_rows", "extra_rows", "size_rule_users", "order_users"))


def test_popularity_metrics_lie_in_unit_interval(spark, small_dir):
    for row in jobs.popularity_eval(spark, small_dir).collect():
        for value in (row.precision_at_k, row.map_at_k, row.ndcg_at_k):
            assert value is None or 0.0 <= value <= 1.0


def test_split_labels_survive_write_and_reload(spark, small_dir):
    from tastegraph.session import work_dir
    from tastegraph.sources import splits_io
    labelled = split_ratings(read_ratings(spark, small_dir), order="temporal", min_ratings=20)
    path = splits_io.write_splits(labelled, work_dir(spark, "test-split"), files=3)
    back = splits_io.read_splits(spark, path)
    assert back.exceptAll(labelled).count() == 0 and labelled.exceptAll(back).count() == 0
    assert back.schema == labelled.schema


def test_random_pairs_and_cohorts_on_tables(spark, small_dir):
    pairs = jobs.random_user_pairs(spark, small_dir).collect()
    assert len(pairs) == 100 and len(set(pairs)) == 100 and all(p.user_1 < p.user_2 for p in pairs)
    rows = {r.pair_type: r for r in jobs.cohort_correlation(spark, small_dir).collect()}
    assert set(rows) == {"top_100_pairs", "random_100_pairs"}
    assert rows["random_100_pairs"].n_pairs == 100


def test_split_reader_accepts_one_folder_per_split(spark, small_dir, scratch):
    from tastegraph.sources import splits_io
    labelled = split_ratings(read_ratings(spark, small_dir), order="temporal", min_ratings=20)
    for label in ("train", "val", "test"):
        labelled.filter(f"split = '{label}'").drop("split").write.parquet(f"{scratch}/{label}")
    back = splits_io.read_splits(spark, scratch)
    assert back.exceptAll(labelled).count() == 0 and labelled.exceptAll(back).count() == 0


def test_latest_only_normalisation_keeps_one_row_per_key(spark, small_dir):
    from tastegraph.operators.ratings import normalize_ratings
    rows = normalize_ratings(read_ratings(spark, small_dir), latest_only=True)
    assert rows.count() == rows.select("user_id", "movie_id").distinct().count()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_hot_bucketed_split_equals_the_plain_split_on_tables(spark, data_root, folder):
    ratings = read_ratings(spark, f"{data_root}/{folder}")
    for order in ("random", "temporal"):
        plain = split_ratings(ratings, order=order, min_ratings=30)
        bucketed = split_ratings(ratings, order=order, min_ratings=30, hot_rows=100)
        assert plain.exceptAll(bucketed).count() == 0 and bucketed.exceptAll(plain).count() == 0


def test_profile_and_latest_rows_on_odd_tables(spark, data_root):
    from tastegraph.operators.ratings import latest_per_key, ratings_profile
    ratings = read_ratings(spark, f"{data_root}/odd")
    profile = ratings_profile(ratings).first()
    assert profile.n_rows == ratings.count()
    assert profile.n_repeated == ratings.count() - ratings.distinct().count()
    latest = latest_per_key(ratings)
    assert latest.agg({"n_versions": "sum"}).first()[0] == ratings.filter("movie_id is not null").count()
