import csv
import io
import os

from pyspark.sql import functions as F
from tastegraph.sources.export_lines import parse_catalog_lines, parse_rating_lines


def _write(folder, name, lines):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        for line in lines:
            fh.write(line + "\n")
    return path


def _plain_reason(line):
    text = line.rstrip("\r")
    if text.strip() == "":
        return "blank", None
    fields = [f.strip() for f in next(csv.reader(io.StringIO(text), skipinitialspace=True))]
    if len(fields) != 4:
        return "field_count", None
    import re
    if not (re.fullmatch(r"[+-]?\d+", fields[0]) and re.fullmatch(r"[+-]?\d+", fields[1])
            and re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", fields[2]) and re.fullmatch(r"[+-]?\d+", fields[3])):
        return "bad_number", None
    if float(fields[2]) not in [x / 2 for x in range(1, 11)]:
        return "bad_rating", None
    if not 1 <= int(fields[3]) <= 2147483647:
        return "bad_time", None
    return None, (int(fields[0]), int(fields[1]), float(fields[2]), int(fields[3]))


def test_export_line_reasons_match_a_plain_parser(spark):
    # Made-up export lines covering every rejection reason.
    lines = ["userId,movieId,rating,timestamp", "1,2,3.5,100", "", "   ", "1,2,3.5", "1,2,3.5,100,9", "a,2,3.5,100",
             "1,2,3.7,100", "1,2,3.5,0", "1,2,3.5,2147483648", ' 3 , "4" , 4.0 , 7 \r', '1,2,"3,5",100',
             "1,2,10.0,100", "1,2,3.5,17x", "1,2,.5,3"]
    df = spark.createDataFrame([("ratings_x.csv", i + 1, l) for i, l in enumerate(lines)],
                               "source_file string, line_no bigint, line string")
    got = {r.line_no: (r.reason, None if r.reason else (r.user_id, r.movie_id, r.rating, r.rated_epoch))
           for r in parse_rating_lines(df).collect()}
    want = {i + 1: _plain_reason(l) for i, l in enumerate(lines) if i > 0}
    assert got == want


def test_catalog_lines_keep_position(spark):
    df = spark.createDataFrame([("movies_1.csv", 1, "movieId,title,genres"), ("movies_1.csv", 2, '5,"A, B",X'),
                                ("movies_1.csv", 3, "")], "source_file string, line_no bigint, line string")
    assert [tuple(r) for r in parse_catalog_lines(df).collect()] == [("movies_1.csv", 2, 5, "A, B", "X")]


def test_catalog_upsert_is_idempotent(spark, scratch):
    from tastegraph.sources.catalog import merge_catalog, upsert_catalog
    stored = spark.createDataFrame([(1, "Old", "A"), (2, "Keep", "B")], "movie_id bigint, title string, genres string")
    updates = spark.createDataFrame(
        [("movies_1.csv", 2, 1, "First", "X"), ("movies_2.csv", 2, 1, "Second", None), ("movies_1.csv", 3, 3, "New", "C"),
         ("movies_1.csv", 4, None, "No id", "D")],
        "source_file string, line_no bigint, movie_id bigint, title string, genres string")
    once = upsert_catalog(spark, stored, updates, os.path.join(scratch, "v1"))
    got = {r.movie_id: (r.title, r.genres, r.origin) for r in once.collect()}
    assert got == {1: ("Second", None, "updated"), 2: ("Keep", "B", "kept"), 3: ("New", "C", "updated")}
    twice = merge_catalog(once, updates)
    assert sorted(twice.collect()) == sorted(once.collect())
