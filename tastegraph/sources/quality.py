"""Write validated rows: clean rows and quarantined rows as two datasets of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_quarantine(spark: SparkSession, labelled: DataFrame, path: str, *, reason: str = "reason",
                     show: bool = True, mode: str = "errorifexists") -> DataFrame:
    """Write ``status=clean`` (valid rows) and ``status=quarantine`` (rows with a reason) in one job.

    Prints the count per reason and returns every row read back with its
    reason (null for clean rows).
    """
    status = F.when(F.col(reason).isNull(), "clean").otherwise("quarantine")
    labelled.withColumn("status", status).write.mode(mode).partitionBy("status").parquet(path)
    written = spark.read.parquet(path)
    if show:
        written.groupBy(reason).count().orderBy(reason).show(truncate=False)
    return written.select(*labelled.columns)
