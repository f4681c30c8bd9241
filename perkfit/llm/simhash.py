"""Near-duplicate documents by SimHash fingerprints.

Fingerprints are cut into blocks.  Two fingerprints that differ in at most
``max_distance`` bits leave all but that many blocks untouched, so they agree
on some choice of the remaining blocks: they meet in a join on those bits and
the distance is verified.  Documents with equal fingerprints are one node.

When very many different fingerprints agree on the same blocks, joining them
pair by pair would grow with the square of their number.  Such buckets use
another exact link: each fingerprint also visits the fingerprints half the
distance away, and those that meet there are linked through their smallest
node.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkfit.functions.stored import StoredTables
from perkfit.llm.texts import LOWER, concat_ranges, find_words, text_blocks
from perkfit.operators.components import connected_components

# Shingle hashes are XXH64 with this seed, as in Spark's xxhash64.
SEED = 42
BITS = 64
# Buckets with more fingerprints than this are linked through shared neighbours instead of pair by pair.
PAIRWISE_BUCKET = 50


def shingle_spans(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Text with single spaces between words, span of each shingle in it, and each document's number of shingles.

    A document of fewer words than ``length``, but at least one, has one shingle: all its words.
    """
    starts, ends, first = find_words(data, offsets)
    lengths = ends - starts
    spaced = np.full(int(lengths.sum()) + len(lengths), 32, np.uint8)
    begins = np.cumsum(lengths + 1) - lengths - 1
    spaced[concat_ranges(begins, lengths)] = LOWER[data[concat_ranges(starts, lengths)]]
    words = np.diff(first)
    counts = np.where(words >= length, words - length + 1, np.minimum(words, 1))
    heads = concat_ranges(first[:-1], counts)
    tails = heads + np.repeat(np.minimum(words, length), counts) - 1
    return spaced.tobytes(), begins[heads], (begins + lengths)[tails], counts


def fingerprints(data: np.ndarray, offsets: np.ndarray, length: int) -> np.ndarray:
    """SimHash of each document: a bit is set if it is set in over half of the shingle hashes."""
    text, starts, ends, counts = shingle_spans(data, offsets, length)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(text[s:e], SEED) for s, e in zip(starts.tolist(), ends.tolist())),
                         np.uint64, len(starts))
    result = np.zeros(len(counts), np.uint64)
    filled = np.flatnonzero(counts)
    if len(filled):
        segments = (np.cumsum(counts) - counts)[filled]
        half = counts[filled].astype(np.uint64)
        lanes = np.uint64(0x0000000100000001)
        for bit in range(32):  # two counters at a time, for this bit and the one 32 places up
            sums = np.add.reduceat((hashes >> np.uint64(bit)) & lanes, segments)
            for count, place in ((sums & np.uint64(0xFFFFFFFF), bit), (sums >> np.uint64(32), bit + 32)):
                result[filled] |= (2 * count > half).astype(np.uint64) << np.uint64(place)
    return result


def fingerprint_documents(docs: DataFrame, shingle_words: int = 3, doc_id: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """``doc_id, fingerprint`` (a signed 64-bit integer) of each document; without words it is 0."""
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            found = fingerprints(data, offsets, shingle_words).view(np.int64)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(found)], ["doc_id", "fingerprint"])

    return source.mapInArrow(scan, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def block_masks(max_distance: int) -> list[int]:
    """Bit masks such that any two fingerprints within ``max_distance`` bits agree on all bits of one of them."""
    blocks = max_distance + 3
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(kept) for kept in combinations(parts, blocks - max_distance)]


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def link_fingerprints(nodes: DataFrame, max_distance: int = 2) -> DataFrame:
    """Edges ``a, b`` that connect all of ``nodes`` (``node, fingerprint``, both unique) within ``max_distance`` bits.

    Two nodes within the distance are joined by an edge or a short path; no edge joins others.
    """
    masks = block_masks(max_distance)
    key = F.explode(F.array(*(F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(
        F.lit(_signed(m))).alias("key")) for i, m in enumerate(masks)))).alias("bucket")
    filed = nodes.select("node", "fingerprint", key).select("node", "fingerprint", "bucket.*")
    sizes = filed.groupBy("choice", "key").agg(F.count("*").alias("size")).filter("size > 1")
    filed = filed.join(sizes, ["choice", "key"])

    few = filed.filter(F.col("size") <= PAIRWISE_BUCKET).select("choice", "key", "node", "fingerprint")
    other = few.withColumnsRenamed({"node": "other", "fingerprint": "other_fingerprint"})
    close = few.join(other, ["choice", "key"]).filter(
        (F.col("node") < F.col("other"))
        & (F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other_fingerprint"))) <= max_distance))
    edges = close.select(F.col("node").alias("a"), F.col("other").alias("b"))
    if max_distance == 0:
        return edges.distinct()

    # Fingerprints 2r bits apart or less meet at one that is r bits from both; an odd distance needs a last check.
    many = filed.filter(F.col("size") > PAIRWISE_BUCKET)
    radius = max_distance // 2
    if max_distance % 2 or radius > 1:
        raise ValueError("max_distance must be 0 or 2")
    flips = F.array(*(F.array(F.lit(0).cast("long"), *(F.lit(_signed(1 << b)) for b in range(BITS) if not m >> b & 1))
                      for m in masks))
    visits = many.select("node", "choice", F.explode(F.transform(
        F.element_at(flips, F.col("choice") + 1), lambda flip: F.col("fingerprint").bitwiseXOR(flip))).alias("visited"))
    lowest = visits.groupBy("choice", "visited").agg(F.min("node").alias("a"), F.count("*").alias("size"))
    shared = visits.join(lowest.filter("size > 1"), ["choice", "visited"]).filter("node != a")
    return edges.union(shared.select("a", F.col("node").alias("b"))).distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, doc_id: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    Documents are linked when their fingerprints differ in at most ``max_distance`` bits (0 or 2), and
    ``component_id`` is the smallest id reachable over links, the document's own included. Documents
    without words, NULL texts among them, share fingerprint 0. Repeated rows are repeated in the result.
    """
    tables = StoredTables(docs.sparkSession, "simhash")
    marked = tables.store(fingerprint_documents(docs, shingle_words, doc_id, text))
    nodes = tables.store(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    parts = connected_components(link_fingerprints(nodes, max_distance), "simhash-components")
    named = nodes.join(parts, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return marked.join(named, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """The document with the smallest ``doc_id`` of each near-duplicate group, with all its columns."""
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    copies = groups.filter("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)
