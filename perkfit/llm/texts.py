"""Bytes and words of Arrow text columns, as numpy arrays.

Tasks receive documents in Arrow batches.  The functions here view the text
of many documents as one byte array and find their words without a Python
loop.  Positions are byte positions in UTF-8; a character class that treats
all bytes above 0x7F alike therefore never cuts a character.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bytes of text handled at once; work arrays take a few tens of bytes for each. A longer document is one block.
BLOCK_BYTES = 1 << 19

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Words end at ASCII white space.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False

# Words are runs of ASCII letters, digits and anything beyond ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True


def text_blocks(batches: Iterable[pa.RecordBatch], column: str = "text",
                block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Whole rows of about ``block_bytes`` of text: (rows, bytes, offsets); a NULL text has no bytes."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        text = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
        ends = np.frombuffer(text.buffers()[1], np.int64)[text.offset:text.offset + len(text) + 1]
        raw = text.buffers()[2]
        data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.empty(0, np.uint8)
        first = 0
        while first < len(text):
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + block_bytes, "right")) - 1)
            yield (batch.slice(first, last - first), data[ends[first]:ends[last]],
                   ends[first:last + 1] - ends[first])
            first = last


def find_words(data: np.ndarray, offsets: np.ndarray,
               in_word: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and the index of each document's first word (one more entry than documents)."""
    if not len(data):
        none = np.empty(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    inside = in_word[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = offsets[:-1] < offsets[1:]
    heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
    begins[heads], ends[tails] = inside[heads], inside[tails]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BASE = 0x9E3779B97F4A7C15
_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_powers: list[np.ndarray] = []


def _power_tables(size: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, kept between calls."""
    if not _powers or len(_powers[0]) < size:
        _powers.clear()
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            table = np.full(max(size, BLOCK_BYTES + 1), base, np.uint64)
            table[0] = 1
            _powers.append(np.cumprod(table, dtype=np.uint64))
    return _powers


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes, whatever its length, from one running sum over ``data``."""
    powers, inverses = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * powers[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts])


def doc_of(first: np.ndarray) -> np.ndarray:
    """The document index of each word, from the index of each document's first word."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def sums_by_doc(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``values`` (one per word) in each document; 0 without words."""
    total = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return total[first[1:]] - total[first[:-1]]


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of all ranges ``[start, start + length)``, one range after the other."""
    steps = np.repeat(starts - np.concatenate(([0], np.cumsum(lengths)[:-1])), lengths) if len(starts) else starts
    return steps + np.arange(len(steps))


def merged_spans(spans: pa.Array, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, start and end of each maximal run of covered bytes; positions count from the start of the block."""
    flat = spans.flatten()
    lengths = pc.fill_null(pc.list_value_length(spans), 0).to_numpy()
    doc = np.repeat(np.arange(len(lengths)), lengths)
    start = np.minimum(flat.field("start").to_numpy() + offsets[doc], offsets[doc + 1])
    end = np.minimum(flat.field("end").to_numpy() + offsets[doc], offsets[doc + 1])
    order = np.argsort(start + doc, kind="stable")  # adding the document keeps runs of neighbours apart
    doc, start, end = doc[order], (start + doc)[order], (end + doc)[order]
    reach = np.maximum.accumulate(end) if len(end) else end
    heads = np.flatnonzero(np.concatenate(([True], start[1:] > reach[:-1]))) if len(start) else np.empty(0, int)
    doc, start, end = doc[heads], start[heads], np.maximum.reduceat(end, heads) if len(heads) else end
    filled = start < end
    return doc[filled], (start - doc)[filled], (end - doc)[filled]


def cut_spans(data: np.ndarray, offsets: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What is left of each document without the spans: bytes and offsets."""
    gone = np.zeros(len(data) + 1, np.int8)
    gone[start] += 1
    gone[end] -= 1
    keep = np.cumsum(gone[:-1], dtype=np.int8) == 0
    before = np.concatenate(([0], np.cumsum(keep)))
    return data[keep], before[offsets]


def replace_text(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray,
                 column: str = "text") -> tuple[pa.RecordBatch, np.ndarray]:
    """``rows`` with the given text, and its bytes in each row; a text that keeps its length stays as it was."""
    old = rows.column(column)
    text = pa.LargeStringArray.from_buffers(rows.num_rows, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data))
    same = pc.equal(pc.binary_length(old), pa.array(np.diff(offsets)))
    at = rows.schema.get_field_index(column)
    text = pc.if_else(pc.fill_null(same, True), old, text.cast(old.type))
    return rows.set_column(at, rows.schema.field(at), text), np.diff(offsets)


def pack_rows(docs: DataFrame) -> DataFrame:
    """``doc_id, text, rest``: all other columns, and the id as it came, travel in a struct and clash with no name."""
    return docs.select("doc_id", F.col("text").cast("string").alias("text"),
                       F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("rest"))


def unpack_rows(packed: DataFrame, columns: list[str]) -> DataFrame:
    """Undo ``pack_rows``: the given ``columns`` in their order."""
    return packed.select(*(F.col("text") if c == "text" else F.col("rest").getField(c).alias(c) for c in columns))
