"""How well popularity lists would have served every past month."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastegraph.functions.time import epoch_date, epoch_seconds
from tastegraph.operators.metrics import mean_metrics, metrics_from_hits

# Days of ratings that a list looks back on; None is everything received so far.
HISTORIES = {"all": None, "365": 365, "90": 90}


def _month(epoch: Column) -> Column:
    """Months since year 0 of epoch seconds, in UTC."""
    day = epoch_date(epoch)
    return F.year(day) * F.lit(12) + F.month(day) - F.lit(1)


def monthly_lists(usable: DataFrame, n: int = 100, histories: Mapping[str, int | None] = HISTORIES) -> DataFrame:
    """The ``n`` most-rated movies as each month began, as ``(month, history, movie_id, position)``.

    ``usable`` holds ``movie_id``, ``rated_epoch`` and ``received`` in whole
    seconds.  A rating counts from the month after its receipt to the last
    month whose start lies within the history.  So each one adds 1 at the first
    month and takes 1 away after the last, and a running sum over a movie's few
    months gives its counts; ratings are never copied to every month they serve.
    """
    steps = [
        F.struct(F.lit(name).alias("history"), (_month(F.col("received")) + F.lit(1)).alias("first"),
                 (F.lit(None).cast("int") if days is None else _month(F.col("rated_epoch") + F.lit(days * 86400)) + F.lit(1)).alias("end"))
        for name, days in histories.items()
    ]
    changes = (
        usable.select("movie_id", F.inline(F.array(*steps)))
        .filter(F.col("end").isNull() | (F.col("first") < F.col("end")))
        .select("movie_id", "history", F.inline(F.array(
            F.struct(F.col("first").alias("month"), F.lit(1).alias("change")),
            F.struct(F.col("end").alias("month"), F.lit(-1).alias("change")))))
        .filter(F.col("month").isNotNull())
        .groupBy("history", "movie_id", "month").agg(F.sum("change").alias("change"))
    )
    last = usable.agg(F.max(_month(F.col("rated_epoch")))).scalar()
    in_time = Window.partitionBy("history", "movie_id").orderBy("month")
    counts = (
        changes.select("history", "movie_id", "month", F.sum("change").over(in_time).alias("n_ratings"),
                       F.lead("month").over(in_time).alias("next"))
        .withColumn("until", F.least(F.col("next") - F.lit(1), last))
        .filter((F.col("n_ratings") > 0) & (F.col("month") <= F.col("until")))
        .select("history", "movie_id", "n_ratings", F.explode(F.sequence("month", "until")).alias("month"))
    )
    order = Window.partitionBy("month", "history").orderBy(F.desc("n_ratings"), "movie_id")
    return counts.withColumn("position", F.row_number().over(order)).filter(F.col("position") <= F.lit(n)).select(
        "month", "history", "movie_id", "position")


def popularity_backtest(ratings: DataFrame, n: int = 100, histories: Mapping[str, int | None] = HISTORIES) -> DataFrame:
    """Ranking metrics of each month's popularity lists, for every length of history.

    Lists see only what had been received when the month began.  Everyone who
    rated in the month gets them, and the movies they rated then are relevant.
    Rows without a movie, or rated before 1970 or after their receipt, don't
    count.  Months without a list or without users are absent.
    """
    usable = ratings.select("user_id", "movie_id", "rated_epoch", epoch_seconds("received_at").alias("received")).filter(
        F.col("movie_id").isNotNull() & F.col("rated_epoch").between(F.lit(1), F.col("received")))
    # At most n movies for each month and history: small beside any ratings table.
    lists = monthly_lists(usable, n, histories)
    sizes = lists.groupBy("month", "history").agg(F.count(F.lit(1)).alias("k"))
    rated = usable.select(_month(F.col("rated_epoch")).alias("month"), "user_id", "movie_id").distinct()
    # One list is judged for one user in one month, so these together stand for the user.
    judged = F.struct("month", "history", "k", "user_id").alias("user_id")
    relevant = rated.join(F.broadcast(sizes), on="month", how="inner").select(judged, "movie_id")
    hits = rated.join(F.broadcast(lists.join(sizes, on=["month", "history"], how="inner")), on=["month", "movie_id"], how="inner")
    per_user = metrics_from_hits(hits.select(judged, "position"), relevant, F.col("user_id.k"))
    months = mean_metrics(per_user.groupBy("user_id.month", "user_id.history", "user_id.k"))
    name = F.format_string("%04d-%02d", F.floor(F.col("month") / F.lit(12)), F.col("month") % F.lit(12) + F.lit(1))
    return months.select(name.alias("month"), "history", F.col("k").cast("int").alias("k"), "n_users", "precision_at_k", "map_at_k", "ndcg_at_k")


# Equivalent SQL (DuckDB dialect, tables as views) at the defaults.
POPULARITY_BACKTEST_SQL = """
WITH u AS (SELECT user_id, movie_id, rated_epoch, CAST(floor(epoch(received_at)) AS BIGINT) AS received,
                  date_trunc('month', make_timestamp(rated_epoch * 1000000)) AS month
           FROM ratings WHERE movie_id IS NOT NULL AND rated_epoch >= 1 AND rated_epoch <= floor(epoch(received_at))),
months AS (SELECT DISTINCT month, CAST(epoch(month) AS BIGINT) AS start FROM u),
h AS (SELECT * FROM (VALUES ('all', 24000), ('365', 365), ('90', 90)) AS t(history, days)),
arrived AS (SELECT movie_id, received // 86400 AS rday, rated_epoch, count(*) AS n FROM u GROUP BY ALL),
counts AS (SELECT m.month, h.history, a.movie_id, sum(a.n) AS n
           FROM months m CROSS JOIN h JOIN arrived a ON a.rday * 86400 < m.start AND a.rated_epoch >= m.start - h.days * 86400 GROUP BY ALL),
lists AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY month, history ORDER BY n DESC, movie_id) AS p FROM counts) WHERE p <= 100),
k AS (SELECT month, history, count(*) AS k FROM lists GROUP BY ALL),
rel AS (SELECT DISTINCT month, user_id, movie_id FROM u),
m AS (SELECT month, history, k, user_id, count(*) AS m FROM rel JOIN k USING (month) GROUP BY ALL),
hits AS (SELECT month, history, user_id, p, row_number() OVER (PARTITION BY month, history, user_id ORDER BY p) AS j
         FROM rel JOIN lists USING (month, movie_id)),
s AS (SELECT month, history, user_id, count(*) AS h, sum(j / p) AS ap, sum(1 / log2(p + 1)) AS dcg FROM hits GROUP BY ALL),
idcg AS (SELECT i, sum(1 / log2(i + 1)) OVER (ORDER BY i) AS idcg FROM range(1, 101) AS t(i))
SELECT strftime(month, '%Y-%m') AS month, history, CAST(k AS INTEGER) AS k, count(*) AS n_users, avg(coalesce(h, 0) / k) AS precision_at_k,
       avg(coalesce(ap, 0) / least(m, k)) AS map_at_k, avg(coalesce(dcg, 0) / idcg) AS ndcg_at_k
FROM m LEFT JOIN s USING (month, history, user_id) JOIN idcg ON i = least(m, k) GROUP BY month, history, k
"""
