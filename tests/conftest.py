import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from tastegraph.session import checkpoint_root


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tastegraph-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    checkpoint_root(session)
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="tastegraph-test-")


RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating float, rated_epoch bigint, received_at timestamp"


def ratings_frame(spark, rows):
    """Ratings from (user, movie, rating[, epoch]) tuples; received_at is one day after the epoch."""
    import datetime as dt
    full = []
    for r in rows:
        user, movie, rating = r[0], r[1], r[2]
        epoch = r[3] if len(r) > 3 else 1_600_000_000
        received = dt.datetime(2020, 9, 14, tzinfo=dt.timezone.utc) if epoch is None else \
            dt.datetime.fromtimestamp(epoch + 86400, dt.timezone.utc)
        full.append((user, movie, None if rating is None else float(rating), epoch, received))
    return spark.createDataFrame(full, RATINGS_SCHEMA)
