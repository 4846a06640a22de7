"""The corpus pipeline: from stored documents to token ids of clean, distinct texts.

Each stage takes (spark, docs, location) and returns what the next one works on; ``location``
is the folder of tables. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from thermofleet.llm import bpe, contamination, lines, neighbours, quality
from thermofleet.session import scratch_path


def accept_quality(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents that pass the current quality policy."""
    return quality.accepted(docs, "2026-03")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Texts without lines seen elsewhere; documents left with no text by this are dropped."""
    left = lines.remove_repeated_lines(docs)
    return (left.where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
            .withColumn("n_chars", F.when(F.col("n_removed") == 0, F.col("n_chars")).otherwise(F.length("text").cast("long")))
            .select(docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """One document of each class of near duplicates: the one with the smallest id."""
    others = neighbours.similar_documents(docs).where("doc_id != class_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents that repeat no benchmark item; items of under seven words also occur by chance and don't count."""
    benchmark = spark.read.parquet(os.path.join(location, "benchmark.parquet"))
    found = contamination.find_overlaps(docs, benchmark).where(F.col("n_words") >= contamination.LEAST_CHANGED).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Token ids of each document and the text they decode to."""
    return bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", accept_quality),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_texts),
    ("encoding", encode),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored before the next stage reads it."""
    docs = spark.read.parquet(os.path.join(location, "documents.parquet"))
    for number, (_, stage) in enumerate(STAGES, 1):
        path = scratch_path(spark, f"corpus-stage-{number}")
        stage(spark, docs, location).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
