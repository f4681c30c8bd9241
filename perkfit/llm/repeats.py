"""Exact removal of long passages that occur earlier in the corpus.

A byte goes if some string of ``min_length`` bytes that covers it also starts
at an earlier place: in a document with a smaller id, or further up in the
same one.  The first copy of everything stays.

In a sorted list of all suffixes, copies stand side by side, and the nearest
entries with smaller positions tell how long a match each suffix has with
earlier text (its longest previous factor).  Sorting every suffix of a corpus
would move many times its size, so only text that can have a copy is sorted:

1.  Every string of ``min_length`` bytes is filed under its smallest
    ``GRAM``-byte hash, its anchor.  Equal strings have equal anchors, and
    neighbouring strings mostly share one, so a corpus has few anchors.
2.  The strings that share an anchor form a stretch of text.  Of equal
    stretches all but the first are copies from end to end.
3.  Anchors left with several different stretches need a closer look: their
    text is brought together and its suffixes are sorted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkfit.functions.stored import StoredTables
from perkfit.llm.texts import (concat_ranges, cut_spans, hash_spans, merged_spans, mix, pack_rows, replace_text,
                               text_blocks, unpack_rows)

MIN_LENGTH = 100
# Bytes of an anchor. Longer anchors rarely repeat by chance; shorter ones are fewer.
GRAM = 32
# Anchors with more different stretches than this have their strings compared by hash, spread over all tasks.
SORTED_STRETCHES = 20_000


def _joined(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    z = x * np.uint64(0xD6E8FEB86659FD93) + y
    z ^= z >> np.uint64(32)
    return z


def hash_each_start(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from each position on, built by doubling (``length`` is 8 or more)."""
    count = len(data) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    x = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)).astype(np.uint64)
    size = 8
    while 2 * size <= length:
        x = _joined(x[:-size], x[size:])
        size *= 2
    return mix(x[:count] if size == length else _joined(x[:count], x[length - size:]))


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` consecutive values."""
    count, size = len(x) - width + 1, 1
    while 2 * size <= width:
        x = np.minimum(x[:-size], x[size:])
        size *= 2
    return np.minimum(x[:count], x[width - size:][:count])


def find_stretches(data: np.ndarray, offsets: np.ndarray, min_length: int = MIN_LENGTH) -> tuple[np.ndarray, ...]:
    """Anchor hash, stretch hash, document index, start in the document and number of strings of each stretch."""
    sizes = np.maximum(np.diff(offsets) - min_length + 1, 0)
    begins = concat_ranges(offsets[:-1], sizes)
    if not len(begins):
        none = np.empty(0, np.int64)
        return none.astype(np.uint64), none.astype(np.uint64), none, none, none
    grams = hash_each_start(np.ascontiguousarray(data), GRAM)
    places = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    anchor = (_sliding_min(places, min_length - GRAM + 1)[begins] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    heads = np.flatnonzero(np.concatenate(([True], anchor[1:] != anchor[:-1])))
    counts = np.diff(np.append(heads, len(begins)))
    starts, docs = begins[heads], np.repeat(np.arange(len(sizes)), sizes)[heads]
    whole = hash_spans(data, starts, starts + counts + min_length - 1)
    return grams[anchor[heads]], whole, docs, starts - offsets[docs], counts


_STRETCH = "anchor long, whole long, doc_id long, start int, strings int"
_SPAN = "array<struct<start:int,end:int>>"


def _later_than_first(keys: list[np.ndarray], doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows ordered by ``keys`` and place, and which of them have an equal row at an earlier place."""
    order = np.lexsort((start, doc, *reversed(keys)))
    new = np.ones(len(order), bool)
    if len(order):
        new[1:] = np.any([k[order[1:]] != k[order[:-1]] for k in keys], axis=0)
    first = order[np.flatnonzero(new)[np.cumsum(new) - 1]] if len(order) else order
    return order, (doc[order] != doc[first]) | (start[order] != start[first])


def _scan(docs: DataFrame, min_length: int) -> DataFrame:
    """Stretches of all documents; ``copy`` marks those with an equal one earlier in the same block.

    Only the first of equal stretches in a block is dealt out by its anchor, so that one very frequent passage
    sends a row a block to its task; the others need no more comparison and are dealt out by their document.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            anchor, whole, doc, start, strings = find_stretches(data, offsets, min_length)
            ids = rows.column("doc_id").to_numpy()[doc] if len(doc) else doc
            order, later = _later_than_first([anchor, whole], ids, start)
            copy = np.zeros(len(order), bool)
            copy[order] = later
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor.view(np.int64)), pa.array(whole.view(np.int64)), pa.array(ids.astype(np.int64)),
                 pa.array(start.astype(np.int32)), pa.array(strings.astype(np.int32)), pa.array(copy)],
                ["anchor", "whole", "doc_id", "start", "strings", "copy"])

    return docs.filter("doc_id IS NOT NULL").mapInArrow(scan, f"{_STRETCH}, copy boolean")


def _compare_stretches(stretches: DataFrame) -> DataFrame:
    """Stretches that are copies, and (``copy`` false) the first of each kind where an anchor has several kinds."""
    route = F.when(F.col("copy"), F.xxhash64("doc_id", "start")).otherwise(F.col("anchor"))
    dealt = stretches.repartition(route).sortWithinPartitions("copy", "anchor", "whole", "doc_id", "start")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # What the next rows continue: the anchor and kind of the row before, the place of that kind's first
        # stretch, the number of kinds of the anchor so far and its first stretch.
        anchor_before = whole_before = head = None
        place, kinds_before = (0, 0), 0
        for batch in batches:
            known = batch.column("copy").to_numpy(zero_copy_only=False)
            if known.any():
                yield batch.filter(pa.array(known))
                batch = batch.filter(pa.array(~known))
            if not batch.num_rows:
                continue
            anchor, whole, doc, start = (batch.column(c).to_numpy() for c in ("anchor", "whole", "doc_id", "start"))
            new_anchor = np.concatenate(([anchor[0] != anchor_before], anchor[1:] != anchor[:-1]))
            new_kind = new_anchor | np.concatenate(([whole[0] != whole_before], whole[1:] != whole[:-1]))
            kind, owner = np.cumsum(new_kind), np.cumsum(new_anchor)
            first_doc = np.concatenate(([place[0]], doc[new_kind]))
            first_start = np.concatenate(([place[1]], start[new_kind]))
            copy = ~new_kind & ((doc != first_doc[kind]) | (start != first_start[kind]))
            kinds = np.bincount(owner[new_kind], minlength=owner[-1] + 1)
            if kinds_before == 1 and kinds[0]:
                yield head
            kinds[0] += kinds_before
            out = copy | (new_kind & (kinds[owner] > 1))
            if out.any():
                marked = batch.set_column(batch.schema.get_field_index("copy"), "copy", pa.array(copy))
                yield marked.filter(pa.array(out))
            if owner[-1]:
                head = batch.slice(int(np.flatnonzero(new_anchor)[-1]), 1)
            anchor_before, whole_before, kinds_before = anchor[-1], whole[-1], int(kinds[-1])
            place = (first_doc[-1], first_start[-1])

    return dealt.mapInArrow(compare, f"{_STRETCH}, copy boolean")


def later_copies(text: np.ndarray, at: np.ndarray, doc: np.ndarray, start: np.ndarray, length: int) -> np.ndarray:
    """Which of the suffixes that begin ``at`` have their first ``length`` bytes at an earlier place, too.

    The suffixes are ranked by 8, 16, 32, ... bytes and put in that order, equal ones by place. The nearest
    suffix with a smaller place and the longest match is then the neighbour before, and the longest previous
    factor reaches ``length`` exactly where the ranks of the two are equal.
    """
    rank = np.unique(np.ndarray(len(text) - 7, ">u8", text, strides=(1,)).astype(np.uint64), return_inverse=True)[1]
    size = 8
    while 2 * size <= length:
        rank = np.unique(rank[:-size] * len(text) + rank[size:], return_inverse=True)[1]
        size *= 2
    ranks = rank[at] * len(text) + rank[at + length - size]
    order, later = _later_than_first([ranks], doc, start)
    result = np.zeros(len(at), bool)
    result[order] = later
    return result


def _runs(flags: np.ndarray, piece: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each run of true ``flags`` within a piece."""
    edge = piece[1:] != piece[:-1]
    begins, ends = flags.copy(), flags.copy()
    begins[1:] &= edge | ~flags[:-1]
    ends[:-1] &= edge | ~flags[1:]
    return np.flatnonzero(begins), np.flatnonzero(ends)


def _cut_pieces(docs_with_asked: DataFrame, min_length: int) -> DataFrame:
    """The text of each stretch asked for: ``anchor, doc_id, start, piece``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            asked = rows.column("asked")
            flat = asked.flatten()
            if not len(flat):
                continue
            lengths = pc.fill_null(pc.list_value_length(asked), 0).to_numpy()
            doc = np.repeat(np.arange(len(lengths)), lengths)
            start, strings = (flat.field(c).to_numpy().astype(np.int64) for c in ("start", "strings"))
            sizes = np.minimum(strings + min_length - 1, np.diff(offsets)[doc] - start)
            fits = sizes >= min_length  # always, unless rows with different texts share an id
            doc, start, sizes, anchor = doc[fits], start[fits], sizes[fits], flat.field("anchor").to_numpy()[fits]
            bounds = np.concatenate(([0], np.cumsum(sizes))).astype(np.int64)
            pieces = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sizes), [
                None, pa.py_buffer(bounds), pa.py_buffer(data[concat_ranges(offsets[doc] + start, sizes)])])
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor), rows.column("doc_id").take(pa.array(doc)), pa.array(start.astype(np.int32)),
                 pieces.cast(pa.binary())], ["anchor", "doc_id", "start", "piece"])

    return docs_with_asked.mapInArrow(cut, "anchor long, doc_id long, start int, piece binary")


def _places(batch: pa.RecordBatch, min_length: int) -> tuple[np.ndarray, ...]:
    """Text of a batch of pieces and, for each string in it: position, piece, document and start in the document."""
    piece = batch.column("piece").cast(pa.large_binary())
    bounds = np.frombuffer(piece.buffers()[1], np.int64)[piece.offset:piece.offset + len(piece) + 1]
    text = np.frombuffer(piece.buffers()[2], np.uint8)[bounds[0]:bounds[-1]]
    strings = np.diff(bounds) - min_length + 1
    at, owner = concat_ranges(bounds[:-1] - bounds[0], strings), np.repeat(np.arange(len(strings)), strings)
    inside = at - (bounds[:-1] - bounds[0])[owner]
    return text, at, owner, batch.column("doc_id").to_numpy()[owner], batch.column("start").to_numpy()[owner] + inside


def _sort_pieces(pieces: DataFrame, min_length: int) -> DataFrame:
    """Spans of strings that have an earlier copy among the pieces with the same anchor."""

    def spans(batch: pa.RecordBatch) -> pa.RecordBatch:
        text, at, owner, doc, start = _places(batch, min_length)
        begins, ends = _runs(later_copies(text, at, doc, start, min_length), owner)
        return pa.RecordBatch.from_arrays(
            [pa.array(doc[begins]), pa.array(start[begins].astype(np.int32)),
             pa.array((start[ends] + min_length).astype(np.int32))], ["doc_id", "start", "end"])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            anchor = batch.column("anchor").to_numpy()
            others = np.flatnonzero(anchor != anchor[-1])
            cut = int(others[-1]) + 1 if len(others) else 0
            if cut or (held and held[0].column("anchor")[0].as_py() != anchor[0]):
                yield spans(pa.Table.from_batches([*held, batch.slice(0, cut)]).combine_chunks().to_batches()[0])
                held = []
            held.append(batch.slice(cut))
        if held:
            yield spans(pa.Table.from_batches(held).combine_chunks().to_batches()[0])

    return pieces.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        sort, "doc_id long, start int, end int")


def _compare_strings(pieces: DataFrame, min_length: int) -> DataFrame:
    """As ``_sort_pieces``, comparing strings by hash in an aggregation that no single anchor can overload."""

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                text, at, _, doc, start = _places(batch, min_length)
                found = hash_each_start(np.ascontiguousarray(text), min_length)[at]
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(doc),
                                                  pa.array(start.astype(np.int32))], ["string", "doc_id", "start"])

    every = pieces.mapInArrow(strings, "string long, doc_id long, start int")
    first = every.groupBy("string").agg(F.min(F.struct("doc_id", "start")).alias("first"))
    return every.join(first, "string").filter(F.struct("doc_id", "start") > F.col("first")).select(
        "doc_id", "start", (F.col("start") + min_length).cast("int").alias("end"))


def with_repeats(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """``docs`` with ``repeats``: byte spans of each text that occur earlier; they may touch and overlap.

    ``doc_id`` must be an integer. A NULL text has no spans, and neither has a document without an id. Rows
    that repeat an id count as one place, so that neither is a copy of the other.
    """
    if min_length < 2 * GRAM:
        raise ValueError(f"min_length must be at least {2 * GRAM}")
    tables = StoredTables(docs.sparkSession, "repeats")
    texts = docs.withColumn("doc_id", F.col("doc_id").cast("long"))
    compared = tables.store(_compare_stretches(_scan(texts.select("doc_id", "text"), min_length)))
    inspect = compared.filter("NOT copy")
    crowded = inspect.groupBy("anchor").count().filter(F.col("count") > SORTED_STRETCHES).select("anchor")

    # Both joins read ``texts`` alike, with an outer join, so that Spark moves them once.
    asked = inspect.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "start", "strings")).alias("asked"))
    pieces = _cut_pieces(texts.join(asked, "doc_id", "left"), min_length)
    if crowded.isEmpty():
        found = _sort_pieces(pieces, min_length)
    else:
        found = _sort_pieces(pieces.join(crowded, "anchor", "left_anti"), min_length).union(
            _compare_strings(pieces.join(crowded, "anchor", "left_semi"), min_length))
    copies = compared.filter("copy").select(
        "doc_id", "start", (F.col("start") + F.col("strings") + min_length - 1).cast("int").alias("end"))
    repeats = copies.union(found).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("repeats"))
    return texts.join(repeats, "doc_id", "left")


def digest_without_repeats(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """What removal does to each text: its bytes, bytes and runs removed, and the SHA-256 of what is left."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            doc, start, end = merged_spans(rows.column("repeats"), offsets)
            kept, bounds = cut_spans(data, offsets, start, end)
            sizes, runs = np.diff(offsets), np.bincount(doc, minlength=rows.num_rows)
            text = kept.tobytes()
            sha = [hashlib.sha256(text[a:b]).hexdigest() for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(sizes), pa.array(sizes - np.diff(bounds)), pa.array(runs), pa.array(sha)],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return with_repeats(docs.select("doc_id", F.col("text").cast("string").alias("text")), min_length).mapInArrow(
        digest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def remove_repeats(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """``docs`` with every later copy cut out of ``text``; a document of which nothing is left goes.

    Only whole characters are removed. All other columns stay as they are, and so do documents that had no
    text to begin with.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            _, start, end = merged_spans(rows.column("repeats"), offsets)
            within = np.append((data & 0xC0) == 0x80, False)
            for _ in range(3):
                start, end = start + within[start], end - within[end]
            filled = start < end
            rows, sizes = replace_text(rows, *cut_spans(data, offsets, start[filled], end[filled]))
            yield rows.filter(pa.array((sizes > 0) | (np.diff(offsets) == 0))).drop_columns(["repeats"])

    left = with_repeats(pack_rows(docs), min_length)
    return unpack_rows(left.mapInArrow(cut, left.drop("repeats").schema), docs.columns)
