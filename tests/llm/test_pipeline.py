"""The corpus pipeline on a small landed folder."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from tastegraph.llm.repeated_passages import remove_repeated_passages


def test_all_stages_leave_packed_sequences_of_kept_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    landed = spark.read.parquet(f"{folder}/documents.parquet")
    packed = corpus_pipeline.run(spark, folder)
    sizes = packed.groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("tokens"))
    assert sizes.where("n <> tokens").isEmpty()
    # Every file holds sequences of one length.
    files = packed.groupBy(F.input_file_name()).agg(F.count_distinct("length").alias("lengths"))
    assert files.where("lengths > 1").isEmpty() and packed.select("length").distinct().count() > 5
    assert sizes.join(landed, "doc_id", "left_anti").isEmpty()
    assert 0.5 * landed.count() < sizes.count() < landed.count()


def test_cuts_leave_whole_characters_and_old_replacement_characters(spark):
    # Made-up texts; in the last one, the passage found earlier begins inside a character of two bytes.
    digits = "0123456789" * 10
    docs = spark.createDataFrame([(1, "x\u00e9" + digits), (2, "\ufffd y\u00c9" + digits + "\u00ea z"), (3, "\u00a9" + digits)],
                                 "doc_id long, text string")
    kept = {r.doc_id: r.kept.decode() for r in remove_repeated_passages(docs, 100, characters=True).collect()}
    assert kept == {1: "x\u00e9" + digits, 2: "\ufffd y\u00c9\u00ea z", 3: ""}
