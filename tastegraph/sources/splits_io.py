"""Write a labelled split as train / val / test Parquet datasets and read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegraph.functions.hashing import seeded_hash
from tastegraph.operators.splits import LABELS


def write_splits(labelled: DataFrame, path: str, *, files: int | None = None, mode: str = "errorifexists") -> str:
    """Write ``split=train``, ``split=val`` and ``split=test`` under ``path`` in one job.

    ``mode='overwrite'`` replaces earlier output at ``path``.

    By default the labelled rows are written as they are partitioned, with
    no extra shuffle.  With ``files``, rows are first spread over that many
    tasks by a hash of the whole row, so each split comes out as ``files``
    Parquet files and one heavy user does not make one huge file.  Helper
    columns never reach the output.
    """
    if files:
        labelled = labelled.repartition(files, seeded_hash(0, *labelled.columns))
    (
        labelled.write.mode(mode)
        .option("compression", "snappy")
        .partitionBy("split")
        .parquet(path)
    )
    spark = labelled.sparkSession
    for label in LABELS:
        if not _exists(spark, f"{path}/split={label}"):
            labelled.limit(0).drop("split").write.parquet(f"{path}/split={label}")
    return path


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_split(spark: SparkSession, path: str, label: str) -> DataFrame:
    """One split dataset; only its folder is listed and read.

    Both layouts are read: ``split=<label>`` folders from :func:`write_splits`
    and plain ``train`` / ``val`` / ``test`` folders written one per split.
    """
    if label not in LABELS:
        raise ValueError(f"unknown split {label!r}")
    base = path.rstrip("/")
    folder = f"{base}/split={label}"
    if not _exists(spark, folder) and _exists(spark, f"{base}/{label}"):
        folder = f"{base}/{label}"
    return spark.read.parquet(folder)


def read_splits(spark: SparkSession, path: str) -> DataFrame:
    """All written splits, labelled by the dataset each row came from."""
    frames = [read_split(spark, path, label).withColumn("split", F.lit(label)) for label in LABELS]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
