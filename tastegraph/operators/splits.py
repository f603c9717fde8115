"""Per-user train / validation / test splits by position.

For a user with n rows and 0-based position i, a row is train when
i < train_ratio * n, validation when i < (train_ratio + val_ratio) * n and
test otherwise.  The comparison is done in integers on the ratios as exact
fractions, so 0.8 / 0.1 / 0.1 means ``10 i < 8 n`` and ``10 i < 9 n``.
Positions come from :mod:`tastegraph.operators.ranking`, which keeps a very
heavy user from landing in a single task.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegraph.functions.hashing import seeded_hash
from tastegraph.operators.ranking import HOT_ROWS, positions_within_groups
from tastegraph.operators.ratings import active_ratings, beside_ratings, user_counts

LABELS = ("train", "val", "test")
_MAX_LONG = (1 << 63) - 1


def validate_ratios(train: float, val: float, test: float) -> tuple[Fraction, Fraction]:
    """Check the ratios and return the two cut points as exact fractions."""
    ratios = (train, val, test)
    if any(r < 0 for r in ratios):
        raise ValueError(f"split ratios must be non-negative, got {ratios}")
    if abs(sum(ratios) - 1.0) > 1e-6:
        raise ValueError(f"split ratios must sum to 1 within 1e-6, got {ratios} (sum {sum(ratios)})")
    first = Fraction(train).limit_denominator(1_000_000)
    second = (Fraction(train) + Fraction(val)).limit_denominator(1_000_000)
    return first, second


def _label(position: F.Column, n: F.Column, first: Fraction, second: Fraction) -> F.Column:
    pos, size = position.cast("long"), n.cast("long")
    return (
        F.when(pos * F.lit(first.denominator) < size * F.lit(first.numerator), "train")
        .when(pos * F.lit(second.denominator) < size * F.lit(second.numerator), "val")
        .otherwise("test")
    )


def _order(rows: DataFrame, order: str, seed: int) -> tuple[list[F.Column], F.Column, int]:
    received = [c for c in rows.columns if c == "received_at"]
    if order == "random":
        key = seeded_hash(seed, "user_id", "movie_id", "rating", "rated_epoch", *received)
        cols = [key, F.col("movie_id").asc_nulls_last(), F.col("rated_epoch").asc_nulls_last(),
                *[F.col(c).asc() for c in received], F.col("rating").asc_nulls_last()]
        return cols, key, 48
    if order == "temporal":
        cols = [F.col("rated_epoch").asc_nulls_last(), F.col("movie_id").asc_nulls_last(),
                *[F.col(c).asc() for c in received], F.col("rating").asc()]
        lead = F.coalesce(F.col("rated_epoch"), F.lit(_MAX_LONG))
        return cols, lead, 16
    raise ValueError(f"order must be 'random' or 'temporal', got {order!r}")


def split_ratings(
    ratings: DataFrame,
    *,
    order: str = "random",
    train_ratio: float = 0.8,
    val_ratio: float = 0.1,
    test_ratio: float = 0.1,
    seed: int = 42,
    min_ratings: int = 500,
    keep_inactive: bool = False,
    hot_rows: int = HOT_ROWS,
) -> DataFrame:
    """Label every row of an active user ``train``, ``val`` or ``test`` in a ``split`` column.

    ``order='random'`` orders each user's rows by a hash of the seed and the
    row, so the labels do not change with partitioning; ``'temporal'`` orders
    them oldest first (rated_epoch, movie_id, received_at if there, rating).  Users
    below ``min_ratings`` rows are dropped, or with ``keep_inactive`` all
    their rows go to test.  Input columns are carried through unchanged.
    """
    first, second = validate_ratios(train_ratio, val_ratio, test_ratio)
    columns = ratings.columns
    sizes = user_counts(ratings).withColumnRenamed("n_ratings", "_tg_n")
    if not keep_inactive:
        sizes = beside_ratings(sizes.filter(F.col("_tg_n") >= F.lit(min_ratings)), min_ratings)
    rows = ratings.join(sizes, on="user_id", how="inner")
    cols, lead, shift = _order(rows, order, seed)
    ranked = positions_within_groups(
        rows, ["user_id"], cols, lead, "_tg_n", shift=shift, hot_rows=hot_rows, out="_tg_pos"
    )
    label = _label(F.col("_tg_pos"), F.col("_tg_n"), first, second)
    if keep_inactive:
        label = F.when(F.col("_tg_n") < F.lit(min_ratings), F.lit("test")).otherwise(label)
    return ranked.select(*columns, label.alias("split"))


def split_summary(labelled: DataFrame) -> DataFrame:
    """Rows and distinct users per split label present."""
    return labelled.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("user_id").alias("n_users")
    )


def approx_split_summary(labelled: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and HyperLogLog++ distinct users per split, for inputs too large to count exactly."""
    return labelled.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("user_id", rsd).alias("n_users_est"),
    )


def split_integrity(ratings: DataFrame, labelled: DataFrame, *, min_ratings: int = 500,
                    train_ratio: float = 0.8, val_ratio: float = 0.1, test_ratio: float = 0.1) -> DataFrame:
    """Checks of a written temporal split, one row per check; a correct split has zeros.

    active_rows and labelled_rows count rows; missing_rows / extra_rows are
    multiset differences over all input columns; size_rule_users counts
    users whose label counts break the ratio rule; order_users counts users
    with a train row newer than one of their held-out rows.
    """
    first, second = validate_ratios(train_ratio, val_ratio, test_ratio)
    columns = ratings.columns
    active = active_ratings(ratings, min_ratings)
    input_copies = active.groupBy(*columns).agg(F.count(F.lit(1)).alias("_a"))
    output_copies = labelled.groupBy(*columns).agg(F.count(F.lit(1)).alias("_b"))
    keys = [input_copies[c].eqNullSafe(output_copies[c]) for c in columns]
    diff = input_copies.join(output_copies, on=keys, how="full_outer").select(
        F.greatest(F.coalesce("_a", F.lit(0)) - F.coalesce("_b", F.lit(0)), F.lit(0)).alias("missing"),
        F.greatest(F.coalesce("_b", F.lit(0)) - F.coalesce("_a", F.lit(0)), F.lit(0)).alias("extra"),
    ).agg(F.sum("missing").alias("missing"), F.sum("extra").alias("extra"))

    per_user = labelled.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("split") == "train").alias("n_train"),
        F.count_if(F.col("split") == "val").alias("n_val"),
        F.max(F.when(F.col("split") == "train", F.col("rated_epoch"))).alias("max_train"),
        F.min(F.when(F.col("split") != "train", F.col("rated_epoch"))).alias("min_heldout"),
    )
    # The rule gives ceil(r * n) rows to a cut point at fraction r = p / q.
    def ceil_frac(f: Fraction) -> F.Column:
        return F.expr(f"div(n * {f.numerator} + {f.denominator - 1}, {f.denominator})")

    user_checks = per_user.agg(
        F.count_if((F.col("n_train") != ceil_frac(first))
                   | (F.col("n_train") + F.col("n_val") != ceil_frac(second))).alias("size_rule_users"),
        F.count_if(F.col("max_train") > F.col("min_heldout")).alias("order_users"),
    )
    report = user_checks.select(
        active.agg(F.count(F.lit(1))).scalar().alias("active_rows"),
        labelled.agg(F.count(F.lit(1))).scalar().alias("labelled_rows"),
        diff.select("missing").scalar().alias("missing"),
        diff.select("extra").scalar().alias("extra"),
        "size_rule_users", "order_users",
    )
    return report.select(
        F.explode(F.array(
            F.struct(F.lit("active_rows").alias("check_name"), F.col("active_rows").cast("bigint").alias("n")),
            F.struct(F.lit("labelled_rows").alias("check_name"), F.col("labelled_rows").cast("bigint").alias("n")),
            F.struct(F.lit("missing_rows").alias("check_name"), F.coalesce(F.col("missing"), F.lit(0)).cast("bigint").alias("n")),
            F.struct(F.lit("extra_rows").alias("check_name"), F.coalesce(F.col("extra"), F.lit(0)).cast("bigint").alias("n")),
            F.struct(F.lit("size_rule_users").alias("check_name"), F.col("size_rule_users").cast("bigint").alias("n")),
            F.struct(F.lit("order_users").alias("check_name"), F.col("order_users").cast("bigint").alias("n")),
        )).alias("c")
    ).select("c.check_name", "c.n")


# Equivalent SQL (DuckDB dialect, tables as views) for the defaults: 0.8 / 0.1 / 0.1, min_ratings 500.

TEMPORAL_SPLIT_CTE = """
temporal_split AS (
  SELECT user_id, movie_id, rating, rated_epoch, received_at,
         CASE WHEN 10 * i < 8 * n THEN 'train' WHEN 10 * i < 9 * n THEN 'val' ELSE 'test' END AS split
  FROM (SELECT *, row_number() OVER (PARTITION BY user_id
                  ORDER BY rated_epoch ASC NULLS LAST, movie_id ASC NULLS LAST, received_at ASC, rating ASC NULLS FIRST) - 1 AS i
        FROM (SELECT *, count(*) OVER (PARTITION BY user_id) AS n FROM ratings) WHERE n >= 500))
"""

TEMPORAL_SPLIT_SQL = f"WITH {TEMPORAL_SPLIT_CTE} SELECT * FROM temporal_split"

# Per-user label counts are fixed by n alone: train ceil(0.8 n), val ceil(0.9 n) - ceil(0.8 n).
RANDOM_SPLIT_SUMMARY_SQL = """
WITH c AS (SELECT user_id, count(*) AS n FROM ratings GROUP BY user_id HAVING count(*) >= 500),
k AS (SELECT user_id, n, (8 * n + 9) // 10 AS tr, (9 * n + 9) // 10 AS upto FROM c),
s AS (SELECT 'train' AS split, tr AS m FROM k UNION ALL SELECT 'val', upto - tr FROM k
      UNION ALL SELECT 'test', n - upto FROM k)
SELECT split, sum(m) AS n_rows, count(*) FILTER (WHERE m > 0) AS n_users FROM s GROUP BY split HAVING sum(m) > 0
"""

SPLIT_INTEGRITY_SQL = """
WITH a AS (SELECT count(*) AS c FROM ratings
           WHERE user_id IN (SELECT user_id FROM ratings GROUP BY user_id HAVING count(*) >= 500))
SELECT check_name, CAST(n AS BIGINT) AS n FROM (VALUES
  ('active_rows', (SELECT c FROM a)), ('labelled_rows', (SELECT c FROM a)), ('missing_rows', 0),
  ('extra_rows', 0), ('size_rule_users', 0), ('order_users', 0)) AS t(check_name, n)
"""
