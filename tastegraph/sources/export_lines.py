"""Parse export files that arrive as a table of lines ``(source_file, line_no, line)``.

Parsing one line at a time with ``from_csv`` uses the same CSV parser as the
file reader, so quoted fields and doubled quotes behave identically, while
the file name and line number stay attached to every parsed row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegraph.functions.csvfields import (
    CATALOG_EXPORT_SCHEMA,
    EXACT_OPTIONS,
    TRIMMED_OPTIONS,
    field_count,
    line_options,
    strip_line_end,
)
from tastegraph.schema import HALF_STARS

INTEGER = r"^[+-]?[0-9]+$"
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def files_named(lines: DataFrame, name_part: str) -> DataFrame:
    """Lines of files whose path contains ``name_part`` (for example ``ratings_``)."""
    return lines.filter(F.col("source_file").contains(name_part))


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines after each file's header (line 1), with a trailing carriage return removed."""
    return lines.filter(F.col("line_no") > 1).withColumn("line", strip_line_end("line"))


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Validate rating export lines; good lines get typed values, bad ones the first failing reason.

    Reasons in order: blank, field_count (not exactly 4 fields), bad_number,
    bad_rating (not a half star from 0.5 to 5.0), bad_time (outside
    1..2^31-1).  Fields are unquoted and trimmed before the checks.
    """
    rows = data_lines(lines)
    schema = "f1 string, f2 string, f3 string, f4 string"
    fields = F.from_csv(F.col("line"), schema, line_options(TRIMMED_OPTIONS))
    parsed = rows.select("source_file", "line_no", "line", fields.alias("f"))
    user = F.col("f.f1")
    movie = F.col("f.f2")
    rating = F.col("f.f3")
    stamp = F.col("f.f4")

    def integer(c: F.Column) -> F.Column:
        return c.rlike(INTEGER) & c.try_cast("bigint").isNotNull()

    numbers_ok = (
        F.coalesce(integer(user), F.lit(False)) & F.coalesce(integer(movie), F.lit(False))
        & F.coalesce(rating.rlike(DECIMAL), F.lit(False)) & F.coalesce(integer(stamp), F.lit(False))
    )
    value = rating.try_cast("double")
    epoch = stamp.try_cast("bigint")
    reason = (
        F.when(F.trim(F.col("line")) == "", "blank")
        .when(field_count("line") != 4, "field_count")
        .when(~numbers_ok, "bad_number")
        .when(~value.isin(HALF_STARS), "bad_rating")
        .when(~epoch.between(1, 2147483647), "bad_time")
    )
    labelled = parsed.withColumn("reason", reason)
    good = F.col("reason").isNull()
    return labelled.select(
        "source_file", "line_no", "reason",
        F.when(good, user.try_cast("bigint")).alias("user_id"),
        F.when(good, movie.try_cast("bigint")).alias("movie_id"),
        F.when(good, value.cast("float")).alias("rating"),
        F.when(good, epoch).alias("rated_epoch"),
        "line",
    )


def parse_catalog_lines(lines: DataFrame) -> DataFrame:
    """Catalogue lines as ``(source_file, line_no, movie_id, title, genres)``; text kept exactly."""
    rows = data_lines(lines).filter(F.col("line") != "")
    parsed = F.from_csv(F.col("line"), CATALOG_EXPORT_SCHEMA, line_options(EXACT_OPTIONS))
    return rows.select("source_file", "line_no", parsed.alias("m")).select(
        "source_file", "line_no", "m.movie_id", "m.title", "m.genres")
