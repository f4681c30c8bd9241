"""Jobs of ``(spark, folder)`` that apply the text operators to whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkfit.llm import (decontaminate, importance, kneser_ney, pieces, quality_rules, repeats, simhash,
                         subword_classifier)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of every document and whether the quality rules keep it."""
    judged = quality_rules.judge_documents(_table(spark, folder, "documents"))
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         base_failed.alias("base_failed"), (~base_failed & F.col("failed_rule").isNull()).alias("kept"),
                         "failed_rule")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(_table(spark, folder, "documents"), shingle_words=3, max_distance=2)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of what is left without it."""
    return repeats.digest_without_repeats(_table(spark, folder, "documents"), min_length=100)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that belong to passages of benchmark items, and a digest of the items found."""
    leaks = decontaminate.measure_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), window=10)
    names = F.array_join(F.array_sort("leaked_items"), ",")
    return leaks.select("doc_id", "n_words", "n_hit", F.size("leaked_items").cast("long").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score of every document by a word-pair model that learned from four fifths of them."""
    documents = _table(spark, folder, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 1
    model = kneser_ney.train(documents.filter(~F.coalesce(held_out, F.lit(False))))
    return kneser_ney.score(documents, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of every document with a tenth of the merges dropped, and whether they spell its text exactly."""
    encoded = pieces.encode_documents(_table(spark, folder, "documents"), dropout=0.1)
    return encoded.select("doc_id", F.size("pieces").cast("long").alias("n_pieces"), "lossless", "pieces")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is of good quality, learned from four fifths of the labels; 0.3 or more passes."""
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0, F.lit(False))
    model = subword_classifier.train(documents, labels.filter(~held_out), "quality")
    good = subword_classifier.probability(documents, model, 1)
    return good.select("doc_id", held_out.alias("held_out"), F.col("probability").alias("score"),
                       (F.col("probability") >= 0.3).cast("int").alias("predicted"))


def benchmark_like_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a tenth of the documents with 20 words or more, preferring those whose words are common in the benchmark."""
    drawn = importance.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), percent=10,
                                min_words=20, max_words=1, buckets=10_000, seed=2024)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
