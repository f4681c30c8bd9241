"""From raw documents to model-ready pieces, in five filtering and encoding stages.

Each stage reads what the stage before it wrote and changes or drops documents for good.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from perkfit.functions.stored import StoredTables
from perkfit.llm import decontaminate, pieces, quality_rules, repeats, simhash


def reject_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail a quality rule."""
    return quality_rules.filter_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each near-duplicate group."""
    return simhash.keep_one_of_each_group(docs, shingle_words=3, max_distance=2)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 100 bytes or more that occur earlier in the corpus."""
    return repeats.remove_repeats(docs, min_length=100)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of ten or more words that occur in the benchmark."""
    items = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    return decontaminate.remove_leaks(docs, items, window=10)


def encode_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece numbers of every text, with a tenth of the merges dropped."""
    return pieces.encode_documents(docs, dropout=0.1).select("doc_id", "pieces")


STAGES = [
    ("quality_rules", reject_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_passages", cut_benchmark_passages),
    ("encoding", encode_text),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``folder``; each stage's output is stored before the next."""
    tables = StoredTables(spark, "corpus")
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        docs = tables.next_round(stage(spark, docs, folder))
    return docs
