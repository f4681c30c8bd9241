"""Text scoring with an interpolated modified Kneser-Ney model of word pairs.

The model predicts each word from the word before it.  Spark counts the
training text in two passes, words first, then pairs of word numbers.  What a
shard of words needs is written as sorted arrays into a folder that all
machines see; scoring tasks map these files into memory and touch only the
pages they look up, so a model may be much larger than a task's memory.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkfit.llm.texts import LOWER, find_words, hash_spans, mix, sums_by_doc, text_blocks
from perkfit.session import new_run_dir

# Stands for the end of a text; as a word before another one, for its start.
END = mix(np.array([0], np.uint64) + np.uint64(0xE5))[0]
# Different words or pairs that a counting task gathers before it sends them on.
HELD_ENTRIES = 2_000_000
# A pair is one number: the first word's place in its shard, then the second word's number.
WORD_BITS = 40

_Table = tuple[np.ndarray, np.ndarray]


def _merged(parts: list[_Table]) -> _Table:
    """Sum the counts of equal keys; keys come out sorted."""
    keys, counts = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(keys)
    keys = keys[order]
    heads = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else order
    return keys[heads], np.add.reduceat(counts[order], heads) if len(keys) else counts


def _pack(values: np.ndarray) -> bytes:
    """Bytes of equal weight side by side, which the shuffle compresses well when values are sorted or small."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T).tobytes()


def _unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def _sent(shards: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> Iterator[tuple[int, bytes, bytes]]:
    """A row for each shard; ``shards`` is sorted."""
    heads = np.flatnonzero(np.concatenate(([True], shards[1:] != shards[:-1]))) if len(shards) else []
    for head, tail in zip(heads, np.append(heads[1:], len(shards)) if len(shards) else []):
        yield int(shards[head]), _pack(keys[head:tail]), _pack(counts[head:tail].astype(np.uint64))


_ROWS = "shard long, keys binary, counts binary, facts array<long>"


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64()))
    columns = zip(*(r if len(r) == 4 else (*r, None) for r in rows))
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                      ["shard", "keys", "counts", "facts"])


def _by_shard(rows: DataFrame, finish: Callable[[int, _Table], Iterator[tuple]]) -> DataFrame:
    """Bring together what was sent to each shard and hand its summed table to ``finish``; facts pass through."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[_Table] = []
        at = None
        for batch in batches:
            for shard, keys, counts, facts in zip(*(c.to_pylist() for c in batch.columns)):
                if facts is not None:
                    yield _batch([(shard, None, None, facts)])
                    continue
                if held and shard != at:
                    yield _batch(list(finish(at, _merged(held))))
                    held = []
                at = shard
                held.append((_unpack(keys), _unpack(counts)))
        if held:
            yield _batch(list(finish(at, _merged(held))))

    return rows.repartition("shard").sortWithinPartitions("shard").mapInArrow(work, _ROWS)


def _save(folder: str, name: str, shard: int, values: np.ndarray) -> None:
    """Write one array of a shard; a repeated task replaces it with the same content at one stroke."""
    path = f"{folder}/{name}-{shard}.npy"
    part = f"{path}.{uuid.uuid4().hex}"
    with open(part, "wb") as file:
        np.save(file, values)
    os.replace(part, path)


@lru_cache(maxsize=8192)
def _mapped(folder: str, name: str, shard: int) -> np.ndarray:
    path = f"{folder}/{name}-{shard}.npy"
    return np.load(path, mmap_mode="r") if os.path.exists(path) else np.empty(0, np.uint64)


def _discounts(seen: np.ndarray) -> np.ndarray:
    """Discounts for counts of 0, 1, 2, and 3 or more, from how many entries were seen 1, 2, 3 and 4 times."""
    n = np.maximum(seen.astype(float), 1e-9)
    y = n[0] / (n[0] + 2 * n[1])
    raw = [k - (k + 1) * y * n[k] / n[k - 1] for k in (1, 2, 3)]
    return np.array([0.0, *(d if 0 < d <= k and seen[k - 1] else k / 2 for k, d in zip((1, 2, 3), raw))])


@dataclass
class KneserNeyModel:
    """Sorted arrays in ``folder``, and the totals of the training text."""

    folder: str
    bits: int
    first: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int64))  # number of each shard's first word
    tokens: int = 0
    pairs: int = 0
    pair_discounts: np.ndarray | None = None
    word_discounts: np.ndarray | None = None
    new_share: float = 0.0  # probability that single words leave to an even spread over all words and a new one

    @property
    def words(self) -> int:
        return int(self.first[-1])

    def shard_of(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - self.bits)).astype(np.int64) if self.bits else np.zeros(len(hashes), np.int64)

    def _each_shard(self, shards: np.ndarray) -> Iterator[tuple[int, slice]]:
        """Shard and stretch of the sorted ``shards``."""
        edges = np.flatnonzero(np.diff(shards)) + 1
        for head, tail in zip(np.concatenate(([0], edges)), np.append(edges, len(shards))):
            if head < tail:
                yield int(shards[head]), slice(int(head), int(tail))

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place in its shard (-1 for a new word) and training count of each of the sorted word hashes."""
        place, count = np.full(len(hashes), -1, np.int64), np.zeros(len(hashes), np.int64)
        for shard, part in self._each_shard(self.shard_of(hashes)):
            known = _mapped(self.folder, "words", shard)
            if len(known):
                at = np.minimum(np.searchsorted(known, hashes[part]), len(known) - 1)
                found = known[at] == hashes[part]
                place[part] = np.where(found, at, -1)
                count[part] = np.where(found, _mapped(self.folder, "counts", shard)[at], 0)
        return place, count

    def per_word(self, name: str, shards: np.ndarray, place: np.ndarray, width: int = 1) -> np.ndarray:
        """Stored values of each word (sorted by shard), 0 for new ones."""
        result = np.zeros((len(shards), width), np.int64)
        for shard, part in self._each_shard(shards):
            values = _mapped(self.folder, name, shard)
            if len(values):
                known = place[part] >= 0
                result[part] = values[np.maximum(place[part], 0)].reshape(-1, width) * known[:, None]
        return result

    def pair_counts(self, shards: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Training count of each pair, given by the first word's shard and the pair's key."""
        order = np.lexsort((keys, shards))
        result = np.zeros(len(keys), np.int64)
        for shard, part in self._each_shard(shards[order]):
            known, at = _mapped(self.folder, "pairs", shard), order[part]
            if len(known):
                place = np.minimum(np.searchsorted(known, keys[at]), len(known) - 1)
                seen = _mapped(self.folder, "pair-counts", shard)[place].astype(np.int64)
                large = np.flatnonzero(seen == 255)
                if len(large):  # counts that don't fit a byte are kept apart, by the pair's place
                    often = _mapped(self.folder, "large-counts", shard)
                    seen[large] = often[np.searchsorted(often[:, 0], place[large]), 1]
                result[at] = np.where(known[place] == keys[at], seen, 0)
        return result


def _sequences(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sorted different words, the words of all documents with their ends as indices, those before them, and
    the index of each document's first word."""
    starts, ends, first = find_words(data, offsets)
    hashes = np.insert(hash_spans(LOWER[data], starts, ends), first[1:], END)
    first = first + np.arange(len(first))
    words, index = np.unique(np.append(hashes, END), return_inverse=True)
    before = np.empty(len(hashes), np.int64)
    before[1:] = index[:-2]
    before[first[:-1]] = index[-1]
    return words, index[:-1], before, first


def _count(docs: DataFrame, table: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]) -> DataFrame:
    """Count keys over all texts; ``table`` gives shard, key and count of each different key of a block."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[_Table]] = {}
        size = 0

        def rows() -> Iterator[pa.RecordBatch]:
            for shard in sorted(held):
                keys, counts = _merged(held[shard])
                yield _batch([(shard, _pack(keys), _pack(counts.astype(np.uint64)))])
            held.clear()

        for _, data, offsets in text_blocks(batches):
            shards, keys, counts = table(data, offsets)
            edges = np.flatnonzero(np.diff(shards)) + 1
            for shard, k, c in zip(shards[np.concatenate(([0], edges))] if len(shards) else [],
                                   np.split(keys, edges), np.split(counts, edges)):
                held.setdefault(int(shard), []).append((k, c))
            size += len(keys)
            if size > HELD_ENTRIES:
                yield from rows()
                size = 0
        yield from rows()

    return docs.mapInArrow(work, _ROWS)


def _shared_folder(docs: DataFrame, folder: str | None) -> str:
    """A new folder for a model that every machine can open as a file path."""
    place = urlparse(f"{folder.rstrip('/')}/{uuid.uuid4().hex}" if folder else new_run_dir(docs.sparkSession, "word-pairs"))
    if place.scheme not in ("", "file"):
        raise ValueError("a model is mapped into memory: give a folder on storage that all machines have mounted")
    os.makedirs(place.path)
    return place.path


def train(docs: DataFrame, text: str = "text", folder: str | None = None) -> KneserNeyModel:
    """Count all texts of ``docs`` into a model.

    Its files go to a new folder below ``folder``, or below the shared working folder; both must be mounted on
    all machines. A NULL text counts as an empty one, a repeated row counts again, and a model of no rows
    gives every word the probability of a new one.
    """
    docs = docs.select(F.col(text).cast("string").alias("text"))
    bits = max(0, docs.rdd.getNumPartitions() - 1).bit_length()
    model = KneserNeyModel(_shared_folder(docs, folder), bits)
    target, shards = model.folder, 1 << bits

    def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        different, index, _, _ = _sequences(data, offsets)
        counts = np.bincount(index, minlength=len(different))
        return model.shard_of(different), different, counts

    def save_words(shard: int, table: _Table) -> Iterator[tuple]:
        _save(target, "words", shard, table[0])
        _save(target, "counts", shard, table[1])
        yield shard, None, None, [len(table[0]), int(table[1].sum())]

    sizes = np.zeros((shards, 2), np.int64)
    for row in _by_shard(_count(docs, words), save_words).select("shard", "facts").collect():
        sizes[row.shard] = row.facts
    model.first = np.concatenate(([0], np.cumsum(sizes[:, 0])))
    model.tokens = int(sizes[:, 1].sum())

    def pairs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        different, index, before, _ = _sequences(data, offsets)
        place, _ = model.find(different)
        shard = model.shard_of(different)
        both, counts = np.unique(before * len(different) + index, return_counts=True)  # sorted by the first word's hash
        a, b = both // len(different), both % len(different)
        number = model.first[shard[b]] + place[b]
        return shard[a], place[a].astype(np.uint64) << np.uint64(WORD_BITS) | number.astype(np.uint64), counts

    def save_pairs(shard: int, table: _Table) -> Iterator[tuple]:
        keys, counts = table
        large = np.flatnonzero(counts >= 255)
        _save(target, "pairs", shard, keys)
        _save(target, "pair-counts", shard, np.minimum(counts, 255).astype(np.uint8))
        _save(target, "large-counts", shard, np.stack((large, counts[large].astype(np.int64)), 1))
        first = (keys >> np.uint64(WORD_BITS)).astype(np.int64)
        kinds = first * 3 + np.minimum(counts, 3).astype(np.int64) - 1
        _save(target, "followers", shard, np.bincount(kinds, minlength=3 * int(sizes[shard, 0])).reshape(-1, 3).astype(np.uint32))
        yield shard, None, None, [0, len(keys), *(int((counts == k).sum()) for k in (1, 2, 3, 4))]
        second, occurs = np.unique(keys & np.uint64((1 << WORD_BITS) - 1), return_counts=True)
        owner = np.searchsorted(model.first, second.astype(np.int64), "right") - 1
        yield from _sent(owner, second, occurs)

    def save_preceding(shard: int, table: _Table) -> Iterator[tuple]:
        values = np.zeros(int(sizes[shard, 0]), np.uint64)
        values[table[0].astype(np.int64) - model.first[shard]] = table[1]
        _save(target, "preceding", shard, values)
        yield shard, None, None, [1, len(values), *(int((values == k).sum()) for k in (1, 2, 3, 4))]

    facts = _by_shard(_by_shard(_count(docs, pairs), save_pairs), save_preceding)
    totals = facts.select(*(F.col("facts")[i].alias(f"f{i}") for i in range(6))).groupBy("f0").sum().collect()
    seen = {r["f0"]: np.array([r[f"sum(f{i})"] for i in range(1, 6)]) for r in totals}
    model.pairs = int(seen[0][0]) if 0 in seen else 0
    model.pair_discounts = _discounts(seen[0][1:] if 0 in seen else np.zeros(4))
    words_seen = seen.get(1, np.zeros(5))
    model.word_discounts = _discounts(words_seen[1:])
    kinds = np.array([words_seen[1], words_seen[2], words_seen[0] - words_seen[1] - words_seen[2]])
    model.new_share = float(kinds @ model.word_discounts[1:]) / max(model.pairs, 1)
    return model


def score(docs: DataFrame, model: KneserNeyModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probability of each text, its end included, with the counts that perplexity and a baseline need.

    ``doc_id, n_tokens, n_known, base_score, score``; perplexity is ``10 ** (-score / n_tokens)``.
    ``base_score`` predicts every word by its own frequency, with half a count added. An empty or NULL text
    consists of its end alone.
    """
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    size = model.words + 1

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            words, index, before, first = _sequences(data, offsets)
            shard = model.shard_of(words)
            place, count = model.find(words)
            preceding = model.per_word("preceding", shard, place)[:, 0]
            followers = model.per_word("followers", shard, place, 3)
            base = np.log10((count + 0.5) / (model.tokens + 0.5 * size))
            if model.pairs:
                cut = model.word_discounts[np.minimum(preceding, 3)]
                alone = (preceding - cut) / model.pairs + model.new_share / size
            else:
                alone = np.full(len(words), 1 / size)
            number = model.first[shard] + place
            joined = np.zeros(len(index), np.int64)
            known = np.flatnonzero((place[before] >= 0) & (place[index] >= 0))
            a, b = before[known], index[known]
            joined[known] = model.pair_counts(
                shard[a], place[a].astype(np.uint64) << np.uint64(WORD_BITS) | number[b].astype(np.uint64))
            total = np.maximum(count, 1)
            backoff = np.where(count > 0, followers @ model.pair_discounts[1:] / total, 1.0)
            chance = (joined - model.pair_discounts[np.minimum(joined, 3)]) / total[before] + backoff[before] * alone[index]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(np.diff(first)), pa.array(sums_by_doc((count > 0)[index], first)),
                 pa.array(sums_by_doc(base[index], first)), pa.array(sums_by_doc(np.log10(chance), first))],
                ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    return source.mapInArrow(work, f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double")
