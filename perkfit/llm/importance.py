"""Draw documents so that the sample resembles a target collection.

Word runs of each document are hashed into a fixed number of buckets.  A
bucket is worth the logarithm of how much more often the target hits it than
the corpus does, and a document the mean worth of its runs.  Adding seeded
Gumbel noise and keeping the highest scores draws without replacement, in
proportion to the exponential of that worth.

A task joins the texts of a batch with a sentinel no word can hold, finds all
words with one pass of a regular expression, and places them in documents by
searching the sentinels' places.  Only totals for each bucket leave the tasks.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from perkfit.functions.stored import StoredTables
from perkfit.llm.texts import text_blocks

SENTINEL = b"\xff"  # no UTF-8 text has this byte
# Runs of ASCII letters, digits and anything beyond ASCII in lower-cased text; a sentinel is a match of its own.
WORD_OR_END = re.compile(rb"[0-9a-z\x80-\xfe]+|\xff")


def run_codes(texts: list[bytes], max_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document and CRC-32 of each run of 1 to ``max_words`` words, and the words of each document.

    A run's code is that of its words joined by one space. Runs never span two documents.
    """
    found = WORD_OR_END.findall(SENTINEL.join([*texts, b""]).lower())
    codes = np.fromiter(map(crc32, found), np.uint32, len(found))
    ends = np.array([i for i in np.flatnonzero(codes == crc32(SENTINEL)) if found[i] == SENTINEL], np.int64)
    run_docs, run_codes = [], []
    for length in range(1, max_words + 1):
        if length > 1:
            codes = np.fromiter(map(crc32, (b" " + word for word in found[length - 1:]), codes.tolist()), np.uint32)
        # The first sentinel at or after a run's start must lie behind its last word.
        doc = np.searchsorted(ends, np.arange(len(codes)))
        within = ends[doc] >= np.arange(len(codes)) + length
        run_docs.append(doc[within])
        run_codes.append(codes[within])
    return np.concatenate(run_docs), np.concatenate(run_codes), np.diff(ends, prepend=-1) - 1


def _texts(rows: pa.RecordBatch) -> list[bytes]:
    return [t or b"" for t in rows.column("text").cast(pa.large_binary()).to_pylist()]


def bucket_counts(docs: DataFrame, max_words: int, buckets: int) -> np.ndarray:
    """How many word runs of all documents fall into each bucket; one row for each task and bucket is shuffled."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for rows, _, _ in text_blocks(batches):
            total += np.bincount(run_codes(_texts(rows), max_words)[1] % buckets, minlength=buckets)
        hit = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(hit), pa.array(total[hit])], ["bucket", "runs"])

    counted = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "bucket long, runs long")
    counts = np.zeros(buckets, np.int64)
    for bucket, runs in counted.groupBy("bucket").agg(F.sum("runs")).collect():  # at most one row for each bucket
        counts[bucket] = runs
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's smoothed shares in target and corpus, rounded down."""
    size = float(len(corpus))
    all_corpus, all_target = corpus.sum() + size, target.sum() + size
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_corpus / ((c + 1.0) * all_target)))
                     for c, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weigh(docs: DataFrame, target: DataFrame, max_words: int = 2, buckets: int = 10_000) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` of every document: the mean gain of its word runs, rounded down.

    A NULL, empty or wordless text has no runs and weight 0. Repeated rows count and are returned each time. With an
    empty target every bucket's gain only reflects how common it is in the corpus. Other columns are ignored.
    """
    gains = bucket_gains(bucket_counts(docs, max_words, buckets), bucket_counts(target, max_words, buckets))

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, _ in text_blocks(batches):
            doc, codes, words = run_codes(_texts(rows), max_words)
            runs = np.bincount(doc, minlength=rows.num_rows)
            order = np.argsort(doc, kind="stable")
            sums = np.concatenate(([0], np.cumsum(gains[codes[order] % buckets])))
            ends = np.cumsum(runs)
            weight = (sums[ends] - sums[ends - runs]) // np.maximum(runs, 1)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *map(pa.array, (words, runs, weight))],
                                             ["doc_id", "n_words", "n_features", "weight"])

    narrow = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    id_type = narrow.schema["doc_id"].dataType.simpleString()
    return narrow.mapInArrow(measure, f"doc_id {id_type}, n_words long, n_features long, weight long")


def noise(seed: int) -> F.Column:
    """A thousand times a Gumbel variate that depends only on ``seed`` and the document's id, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share)))


def resample(docs: DataFrame, target: DataFrame, percent: int, min_words: int = 20, max_words: int = 2,
             buckets: int = 10_000, seed: int = 0) -> DataFrame:
    """Draw ``percent`` % of the documents with at least ``min_words`` words, rounded down.

    Returns ``doc_id, n_words, n_features, weight, score, rank`` of every document; ``rank`` counts the drawn ones from
    1, highest score first and ties by id, and is NULL for all others. See ``weigh`` for odd texts; rows with a NULL id
    share their noise and lose ties.
    """
    tables = StoredTables(docs.sparkSession, "resample")
    # Stored, since sorting reads its input twice.
    scored = tables.store(weigh(docs, target, max_words, buckets).withColumn("score", F.col("weight") + noise(seed)))
    fit = F.col("n_words") >= min_words
    ordered = scored.orderBy(fit.desc(), F.desc("score"), F.asc_nulls_last("doc_id"))
    # The id names the sorted partition in its upper bits and the row within it in its lower 33.
    placed = tables.store(ordered.withColumn("place", F.monotonically_increasing_id()))
    part = F.shiftright("place", 33)
    sizes = placed.groupBy(part.alias("part")).agg(F.count("*").alias("size"), F.count_if(fit).alias("fit"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each sorted partition
    offsets = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"),
                           F.floor(F.sum("fit").over(Window.partitionBy()) * percent / 100).alias("drawn"))
    rank = F.col("offset") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    return placed.withColumn("part", part).join(F.broadcast(offsets), "part").select(
        *scored.columns, F.when(rank <= F.col("drawn"), rank).alias("rank"))
