from collections import Counter

import pytest
from pyspark.sql import functions as F

from tastegraph.operators.splits import split_integrity, split_ratings, split_summary, validate_ratios
from tests.conftest import ratings_frame


def _user_rows(spark, sizes, epochs=True):
    rows = []
    for user, n in sizes.items():
        for i in range(n):
            rows.append((user, 1000 + i, 3.0, 1_500_000_000 + (i * 7919) % n * 60 if epochs else None))
    return ratings_frame(spark, rows)


SIZES = {1: 1, 4: 4, 5: 5, 9: 9, 10: 10, 11: 11, 20: 20, 500: 500}
EXPECTED = {1: (1, 0, 0), 4: (4, 0, 0), 5: (4, 1, 0), 9: (8, 1, 0), 10: (8, 1, 1), 11: (9, 1, 1),
            20: (16, 2, 2), 500: (400, 50, 50)}


def _counts(labelled):
    got = Counter((r.user_id, r.split) for r in labelled.select("user_id", "split").collect())
    return {u: (got[(u, "train")], got[(u, "val")], got[(u, "test")]) for u in SIZES}


@pytest.mark.parametrize("order", ["random", "temporal"])
def test_split_sizes_follow_ratio_rule(spark, order):
    labelled = split_ratings(_user_rows(spark, SIZES), order=order, min_ratings=1)
    assert _counts(labelled) == EXPECTED


@pytest.mark.parametrize("order", ["random", "temporal"])
def test_hot_user_buckets_give_same_labels(spark, order):
    ratings = _user_rows(spark, SIZES)
    plain = split_ratings(ratings, order=order, min_ratings=1)
    bucketed = split_ratings(ratings, order=order, min_ratings=1, hot_rows=5)
    cols = ratings.columns + ["split"]
    assert sorted(plain.select(*cols).collect()) == sorted(bucketed.select(*cols).collect())


def test_random_split_ignores_partitioning(spark):
    ratings = _user_rows(spark, SIZES)
    a = split_ratings(ratings, min_ratings=1, seed=7)
    b = split_ratings(ratings.repartition(5), min_ratings=1, seed=7)
    assert sorted(a.collect()) == sorted(b.collect())
    c = split_ratings(ratings, min_ratings=1, seed=8)
    assert sorted(a.collect()) != sorted(c.collect())


def test_activity_threshold_counts_every_row_inclusive(spark):
    rows = [(1, 10, 4.0), (1, 10, 4.0), (1, None, None), (2, 10, 3.0), (2, 11, 3.0)]
    labelled = split_ratings(ratings_frame(spark, rows), min_ratings=3)
    assert {r.user_id for r in labelled.collect()} == {1}
    assert labelled.count() == 3


def test_keep_inactive_sends_low_activity_rows_to_test(spark):
    labelled = split_ratings(_user_rows(spark, {1: 3, 2: 10}), min_ratings=5, keep_inactive=True)
    rows = labelled.collect()
    assert len(rows) == 13
    assert {r.split for r in rows if r.user_id == 1} == {"test"}
    assert Counter(r.split for r in rows if r.user_id == 2) == {"train": 8, "val": 1, "test": 1}


def test_temporal_split_never_trains_on_the_future(spark):
    labelled = split_ratings(_user_rows(spark, {7: 37, 8: 500}), order="temporal", min_ratings=1)
    per_user = labelled.groupBy("user_id").agg(
        F.max(F.when(F.col("split") == "train", F.col("rated_epoch"))).alias("a"),
        F.min(F.when(F.col("split") != "train", F.col("rated_epoch"))).alias("b"),
        F.max(F.when(F.col("split") == "val", F.col("rated_epoch"))).alias("c"),
        F.min(F.when(F.col("split") == "test", F.col("rated_epoch"))).alias("d"),
    ).collect()
    for r in per_user:
        assert r.a <= r.b and (r.c is None or r.d is None or r.c <= r.d)


def test_split_integrity_is_zero_for_a_correct_split(spark):
    ratings = _user_rows(spark, SIZES)
    labelled = split_ratings(ratings, order="temporal", min_ratings=5)
    checks = {r.check_name: r.n for r in split_integrity(ratings, labelled, min_ratings=5).collect()}
    active = sum(n for n in SIZES.values() if n >= 5)
    assert checks == {"active_rows": active, "labelled_rows": active, "missing_rows": 0, "extra_rows": 0,
                      "size_rule_users": 0, "order_users": 0}
    broken = labelled.withColumn("split", F.when(F.col("user_id") == 500, "train").otherwise(F.col("split")))
    checks = {r.check_name: r.n for r in split_integrity(ratings, broken, min_ratings=5).collect()}
    assert checks["size_rule_users"] == 1


def test_ratios_are_validated_before_reading():
    with pytest.raises(ValueError):
        validate_ratios(0.8, 0.3, -0.1)
    with pytest.raises(ValueError):
        validate_ratios(0.8, 0.1, 0.2)
    validate_ratios(0.7, 0.2, 0.1)


def test_summary_counts_rows_and_users(spark):
    labelled = split_ratings(_user_rows(spark, {1: 10, 2: 9}), min_ratings=1)
    got = {r.split: (r.n_rows, r.n_users) for r in split_summary(labelled).collect()}
    assert got == {"train": (16, 2), "val": (2, 2), "test": (1, 1)}
