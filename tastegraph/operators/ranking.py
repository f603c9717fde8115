"""Exact positions within groups that stay balanced when one group is huge.

A plain ``row_number()`` over ``partitionBy(group)`` sends a whole group to
one task.  One account can hold a large share of all rows, so groups at or
above ``hot_rows`` are cut into buckets of a sort-key prefix: the bucket is
a monotone function of the leading sort column, so a row's position is the
number of the group's rows in earlier buckets plus its row number inside
its own bucket.  Bucket sizes are counted with a partial aggregation and
summed with a window over at most ``2**(64 - shift)`` buckets per group, so
no task ever holds more than one bucket of a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Groups with at least this many rows are split into buckets.
HOT_ROWS = 1_000_000

_BUCKET = "_tg_bucket"
_OFFSET = "_tg_offset"
_BUCKET_ROWS = "_tg_bucket_rows"


def positions_within_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    lead: Column,
    size_col: str,
    *,
    shift: int,
    hot_rows: int = HOT_ROWS,
    out: str = "position",
) -> DataFrame:
    """Add ``out``: the 0-based position of each row in its group under ``order_cols``.

    ``lead`` is a non-null bigint that never decreases along ``order_cols``
    (normally the first sort key); ``size_col`` holds the group's row count.
    Groups below ``hot_rows`` get one bucket, so for them this is an
    ordinary window.
    """
    hot = F.col(size_col) >= F.lit(hot_rows)
    keyed = df.withColumn(_BUCKET, F.when(hot, F.shiftright(lead, shift)).otherwise(F.lit(0).cast("bigint")))
    bucket_rows = (
        keyed.filter(hot)
        .groupBy(*group_cols, _BUCKET)
        .agg(F.count(F.lit(1)).alias(_BUCKET_ROWS))
    )
    before = Window.partitionBy(*group_cols).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = bucket_rows.select(
        *group_cols, _BUCKET, F.coalesce(F.sum(_BUCKET_ROWS).over(before), F.lit(0)).cast("bigint").alias(_OFFSET)
    )
    # The hint keeps the shuffle on group and bucket: a broadcast join would leave a heavy group in one task.
    joined = keyed.join(offsets.hint("merge"), on=[*group_cols, _BUCKET], how="left")
    inside = Window.partitionBy(*group_cols, _BUCKET).orderBy(*order_cols)
    return joined.withColumn(
        out, F.coalesce(F.col(_OFFSET), F.lit(0)) + F.row_number().over(inside) - F.lit(1)
    ).drop(_BUCKET, _OFFSET)


def dense_index(df: DataFrame, key: str, lead: Column, *, shift: int, out: str = "idx") -> DataFrame:
    """Number the distinct rows of ``df`` 0..N-1 in ``lead``-then-``key`` order.

    Used for id maps (such as 32-bit ids for ALS) without an unpartitioned
    window over the whole table: rows are bucketed by ``lead >> shift``, and
    only the bucket counts meet in one task.
    """
    keyed = df.withColumn(_BUCKET, F.shiftright(lead, shift))
    counts = keyed.groupBy(_BUCKET).agg(F.count(F.lit(1)).alias(_BUCKET_ROWS))
    before = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_BUCKET, F.coalesce(F.sum(_BUCKET_ROWS).over(before), F.lit(0)).cast("bigint").alias(_OFFSET))
    inside = Window.partitionBy(_BUCKET).orderBy(lead, F.col(key))
    return (
        keyed.join(offsets, on=_BUCKET, how="inner")
        .withColumn(out, F.col(_OFFSET) + F.row_number().over(inside) - F.lit(1))
        .drop(_BUCKET, _OFFSET)
    )


def ranks_by_count(df: DataFrame, count_col: str, key: str, *, shift: int = 20, out: str = "rank") -> DataFrame:
    """1-based rank of every row by ``count_col`` descending, then ``key`` ascending.

    Rows are bucketed by (count, key >> shift), a monotone prefix of the
    order, so no task ranks more than 2**shift keys; only the bucket counts,
    one row per distinct count and key range, meet in one task.
    """
    keyed = df.withColumn(_BUCKET, F.shiftright(F.col(key), shift))
    counts = keyed.groupBy(count_col, _BUCKET).agg(F.count(F.lit(1)).alias(_BUCKET_ROWS))
    before = Window.orderBy(F.desc(count_col), F.asc(_BUCKET)).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(count_col, _BUCKET,
                            F.coalesce(F.sum(_BUCKET_ROWS).over(before), F.lit(0)).cast("bigint").alias(_OFFSET))
    inside = Window.partitionBy(count_col, _BUCKET).orderBy(F.col(key))
    return (
        keyed.join(offsets, on=[count_col, _BUCKET], how="inner")
        .withColumn(out, F.col(_OFFSET) + F.row_number().over(inside))
        .drop(_BUCKET, _OFFSET)
    )
