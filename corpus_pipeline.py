"""Turn landed documents into packed training sequences, stage by stage.

    run(spark, "/data/landed")

reads ``documents.parquet`` and ``labels.parquet`` in that folder.  Each stage
is written to the shared checkpoint folder before the next one reads it, so a
lost executor costs a stage at most.  All stages but the last keep the columns
of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegraph.llm.jobs import vocabulary_file
from tastegraph.llm.near_duplicates import near_duplicates
from tastegraph.llm.packing import pack_documents, write_buckets
from tastegraph.llm.personal_data import mask_personal_data
from tastegraph.llm.quality_classifier import fit_quality, score_quality
from tastegraph.llm.repeated_passages import remove_repeated_passages
from tastegraph.session import work_dir


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    weights = fit_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_quality(docs, weights).where("quality_score >= 0.5").select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates: five-word shingles, similarity 0.8."""
    path = work_dir(spark, "near-duplicates")
    near_duplicates(docs).where("not kept").select("doc_id").write.parquet(path)
    return docs.join(spark.read.parquet(path), "doc_id", "left_anti").select(*docs.columns)


def new_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without passages of 100 bytes that occur earlier; documents with nothing else go.  Null texts become empty."""
    left = remove_repeated_passages(docs, 100, carry=[c for c in docs.columns if c != "text"], characters=True)
    text = F.col("kept").cast("string")
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return left.where("n_removed = 0 or n_removed < n_bytes").select(*[new.get(c, F.col(f"row.{c}")).alias(c) for c in docs.columns])


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts with personal data replaced by its kind."""
    return mask_personal_data(docs)


def training_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of power-of-two lengths, at most 1024."""
    return pack_documents(docs, vocabulary_file())


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", distinct_documents),
    ("repeated passages", new_passages),
    ("personal data", without_personal_data),
    ("packing", training_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the landed documents; returns the packed sequences, which lie in a folder for each length."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    path = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        out = stage(spark, docs, data_dir)
        if number < len(STAGES):
            out.write.parquet(f"{path}/{number}")
        else:
            write_buckets(out, f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
