"""The corpus operators over stored tables, with production parameters.

Each function takes a session and a folder of tables and returns the whole result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from thermofleet.llm import bpe, contamination, extraction, language, lines, neighbours, passages, placement, quality, reputation, resampling, wavelet, whitening
from thermofleet.session import scratch_path

#: Site rules in force: (verdict, host, path prefix).
SITE_RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]
SHARDS = [f"shard-{i:02d}" for i in range(32)]


def _table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(location, f"{name}.parquet"))


def page_texts(spark: SparkSession, location: str) -> DataFrame:
    """Main text of every page."""
    return extraction.extract_text(_table(spark, location, "pages"))


def quality_ledger(spark: SparkSession, location: str) -> DataFrame:
    """Quality measurements, failure bits and the current policy's verdict per document."""
    entries = quality.apply_policy(quality.ledger(_table(spark, location, "documents")), "2026-03")
    base = F.col("failed").bitwiseAND(F.lit(quality.mask(quality.BASE)).cast("long")) != 0
    return entries.withColumn("base_failed", base)


def page_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Allow or block every page by site rules and host reputation.

    Page URLs carry the number of the document they show; a page's outcome is bad when that
    document is labelled as poor or toxic.
    """
    pages, labels = _table(spark, location, "pages"), _table(spark, location, "labels")
    _, path = reputation.split_url(F.col("url"))
    shown = pages.select("url", F.regexp_extract(path, "([0-9]+)", 1).try_cast("long").alias("doc_id"))
    outcomes = shown.join(labels, "doc_id").select("url", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    return reputation.judge_pages(pages, outcomes, SITE_RULES)


def document_shards(spark: SparkSession, location: str) -> DataFrame:
    """The shard that each document belongs to."""
    return placement.place_rows(_table(spark, location, "documents"), "doc_id", SHARDS)


def token_files(spark: SparkSession, location: str, tokenizers: str | None = None) -> DataFrame:
    """Write every document's token ids to searchable token files and read them back.

    ``tokenizers`` is the folder of tokenizer files, by default TOKENIZER_DIR.
    """
    path = scratch_path(spark, "tokens")
    vocabulary = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    wavelet.write_tokens(_table(spark, location, "documents"), path, vocabulary, end_id=1)
    return wavelet.read_documents(spark, path)


def encoding_round_trip(spark: SparkSession, location: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's byte-pair encoding and of the text it decodes to."""
    vocabulary = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return bpe.encoding_digests(_table(spark, location, "documents"), vocabulary)


def repeated_passages(spark: SparkSession, location: str) -> DataFrame:
    """Every document without runs of 13 words that an earlier document has."""
    return passages.remove_repeats(_table(spark, location, "documents"), digest=True)


def similar_documents(spark: SparkSession, location: str) -> DataFrame:
    """Class and number of near duplicates of every document."""
    return neighbours.similar_documents(_table(spark, location, "documents"))


def benchmark_overlaps(spark: SparkSession, location: str) -> DataFrame:
    """Where documents repeat benchmark items."""
    return contamination.find_overlaps(_table(spark, location, "documents"), _table(spark, location, "benchmark"))


def unrepeated_lines(spark: SparkSession, location: str) -> DataFrame:
    """Every document without lines that repeat, exactly or nearly, elsewhere."""
    return lines.remove_repeated_lines(_table(spark, location, "documents"))


def whitened_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """Every embedding along the four main directions of the distinct ones."""
    return whitening.whiten(_table(spark, location, "embeddings")).withColumn("deviation", F.col("deviation").cast("long"))


def resampled_documents(spark: SparkSession, location: str) -> DataFrame:
    """Every document's weight by likeness to the benchmark, and the rank of those drawn."""
    return resampling.resample(_table(spark, location, "documents"), _table(spark, location, "benchmark"))


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """The language of every document; a quarter of them, by id, is never learned from."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = _table(spark, location, "documents").select("doc_id", held_out.alias("held_out"), "text", "lang")
    network = language.learn(docs.where("not held_out").select("text", "lang"))
    return language.identify(docs.drop("lang"), network)
