"""The corpus operators over a folder of tables; each query takes (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytocohort.llm import decontaminate as benchmarks
from cytocohort.llm import mixing, neardup, neighbours, perplexity, tokencount, topk, toxicity, warc
from cytocohort.llm import quality as pages
from cytocohort.llm.folds import fold_of
from cytocohort.session import workspace

TOKENIZER = "byte_bpe_50k.json"


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def count_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and which exceed 512 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return tokencount.token_counts(_read(spark, tables_dir, "documents"), f"{folder}/{TOKENIZER}")


def classify_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, and whether to keep it."""
    return pages.quality(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "labels"))


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain a benchmark item."""
    return benchmarks.contaminated(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a weighted mix of the sources takes."""
    return mixing.mix(_read(spark, tables_dir, "documents"))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, with a fifth of the labels held out."""
    return toxicity.toxicity(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "labels"), folds=5)


def score_language_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of every document under a model of six sevenths of them."""
    held_out = fold_of(F.col("doc_id"), 7) == 2
    return perplexity.perplexity(_read(spark, tables_dir, "documents"), held_out)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return neighbours.nearest(_read(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector, in whole 256ths."""
    return topk.top_products(_read(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-duplicates that every document belongs to."""
    return neardup.duplicate_classes(_read(spark, tables_dir, "documents"))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as WARC archives below the checkpoint folder, and read the records back."""
    folder = workspace(spark, "warc")
    warc.write_archives(_read(spark, tables_dir, "pages"), folder)
    return warc.read_archives(spark, folder).drop("url")
