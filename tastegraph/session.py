"""Session helpers: shared work folders and a local session for tests and tools."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
_own_roots: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir``.  Only a local-mode
    session without that setting gets a fresh folder of its own, because a
    machine-local folder is useless to executors on other hosts.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or _own_roots.get(spark.sparkContext.applicationId)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="tastegraph-")
        _own_roots[spark.sparkContext.applicationId] = root
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/tastegraph/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so that its lineage ends there."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "tastegraph") -> SparkSession:
    """A local session with the settings the operators are tuned for.

    AQE stays on so that skewed joins are split at run time and small
    sides are broadcast only when their measured size allows it.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", os.environ.get("TASTEGRAPH_DRIVER_MEMORY", "8g"))
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
