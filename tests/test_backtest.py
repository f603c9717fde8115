"""Monthly popularity lists against the reference SQL, and what a month may know."""

import datetime as dt
import random

import duckdb

from tastegraph.operators.backtest import POPULARITY_BACKTEST_SQL, popularity_backtest
from tests.conftest import RATINGS_SCHEMA

UTC = dt.timezone.utc


def _row(user, movie, rated, received):
    return user, movie, None, None if rated is None else int(rated.timestamp()), received


def _rows():
    rnd = random.Random(5)
    start = dt.datetime(2019, 11, 1, tzinfo=UTC)
    rows = [_row(1, None, start, start), _row(1, 1, None, start), _row(1, 1, start + dt.timedelta(days=9), start)]
    for _ in range(900):
        rated = start + dt.timedelta(days=rnd.randrange(600), seconds=rnd.choice([0, 0, 86_399]))
        rows.append(_row(rnd.randrange(12), int(rnd.paretovariate(0.4)) % 150, rated, rated + dt.timedelta(days=rnd.choice([0, 0, 1, 200]))))
    return rows


def _rounded(rows):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows)


def test_backtest_equals_sql(spark):
    frame = spark.createDataFrame(_rows(), RATINGS_SCHEMA)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.register("ratings", frame.toArrow())
    want = _rounded(con.sql(POPULARITY_BACKTEST_SQL).fetchall())
    assert _rounded(popularity_backtest(frame).collect()) == want and len(want) > 50 and {r[2] for r in want} > {100}


def test_later_arrivals_change_no_list(spark):
    jan, feb, mar = (dt.datetime(2020, m, 1, tzinfo=UTC) for m in (1, 2, 3))
    rows = [_row(1, 7, jan, jan), _row(2, 7, feb, feb)]
    late = [_row(3, 8, jan, feb), _row(4, 8, jan, mar)]  # received as February begins, or later
    for extra in ([], late):
        got = popularity_backtest(spark.createDataFrame(rows + extra, RATINGS_SCHEMA), histories={"all": None}).collect()
        assert [tuple(r) for r in got] == [("2020-02", "all", 1, 1, 1.0, 1.0, 1.0)]
    assert popularity_backtest(spark.createDataFrame([], RATINGS_SCHEMA)).count() == 0
