"""Read the landed tables of one data folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tastegraph.schema import RATINGS_COLUMNS

TABLES = ("ratings", "movies", "links", "tags", "export_lines")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed table, ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed ratings with their five columns in a fixed order."""
    return read_table(spark, data_dir, "ratings").select(*RATINGS_COLUMNS)


def read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """Parquet rows at ``path``, or None if nothing is there; any other read error is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
