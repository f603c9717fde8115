"""Ready jobs of ``(spark, data_dir)`` over a folder of landed document tables.

Each applies one operator to a whole table and returns one row per document,
piece or answer; long texts and token ids are returned as digests.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegraph.llm.best_fit_packing import pack_best_fit
from tastegraph.llm.bpe import encode_documents
from tastegraph.llm.near_duplicates import near_duplicates
from tastegraph.llm.packing import pack_documents
from tastegraph.llm.personal_data import KINDS, find_personal_data
from tastegraph.llm.quality_classifier import fit_quality, score_quality
from tastegraph.llm.quality_rules import apply_quality_rules
from tastegraph.llm.ranked_search import rank_documents
from tastegraph.llm.repeated_passages import remove_repeated_passages
from tastegraph.llm.toxicity import fit_toxicity, score_toxicity
from tastegraph.llm.vector_search import top_inner_products


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def vocabulary_file(name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of documents, on 2-word shingles at a similarity of 0.8."""
    return near_duplicates(_read(spark, data_dir, "documents"), words=2, percent=80)


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return apply_quality_rules(_read(spark, data_dir, "documents"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest inner products of every hundredth vector with all others."""
    return top_inner_products(_read(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the fixed formats, and all spans."""
    found = find_personal_data(_read(spark, data_dir, "documents"))
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    fixed = F.filter("spans", lambda s: s["kind"] != "id")
    counts = [F.size(F.filter("spans", lambda s: s["kind"] == F.lit(kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(text(fixed).cast("binary"), 256).alias("base_sha256"), text(F.col("spans")).alias("spans"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of at most 1024 tokens, one row per piece, with a checksum of its ids."""
    return pack_documents(_read(spark, data_dir, "documents"), vocabulary_file()).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text decoded from them."""
    return encode_documents(_read(spark, data_dir, "documents"), vocabulary_file()).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document from its text and its source; ``kept`` from a score of 0.5 on."""
    docs = _read(spark, data_dir, "documents")
    scored = score_quality(docs, fit_quality(docs, _read(spark, data_dir, "labels")))
    return scored.select("doc_id", "text_score", "site_score", "quality_score", (F.col("quality_score") >= 0.5).alias("kept"))


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes that occur earlier."""
    return remove_repeated_passages(_read(spark, data_dir, "documents"), 100).withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labels; ``held_out`` marks the rest."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = _read(spark, data_dir, "documents")
    model = fit_toxicity(docs, _read(spark, data_dir, "labels").where(~held_out))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def densely_packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in as few sequences of 1024 tokens as possible, one row per piece, with a checksum of its ids."""
    return pack_best_fit(_read(spark, data_dir, "documents"), vocabulary_file()).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, to find leaked ones."""
    return rank_documents(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))
