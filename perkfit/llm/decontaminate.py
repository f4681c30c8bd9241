"""Removal of benchmark passages from training text.

All test items go into one suffix automaton over words.  Reading a document
word by word, the automaton tells at each word the longest run of words up to
it that occurs in some item.  A run of ``window`` words, or all of a shorter
item, is a leak.

Most text never comes near an item, so only stretches in which every pair of
neighbouring words also occurs in an item are read by the automaton.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkfit.functions.stored import StoredTables
from perkfit.llm.texts import (ALPHANUMERIC, LOWER, cut_spans, doc_of, find_words, hash_spans, merged_spans, pack_rows,
                               replace_text, sums_by_doc, text_blocks, unpack_rows)

WINDOW = 10
# Words of test items in one automaton (about 200 bytes each). More items are searched for in several passes.
ITEM_WORDS = 200_000


class ItemAutomaton:
    """Generalised suffix automaton of the words of test items, given by their hashes."""

    def __init__(self, items: Iterable[tuple[str, np.ndarray]], window: int = WINDOW):
        items = [(name, words) for name, words in items if len(words)]
        self.window = window
        self.shortest = min([window, *(len(w) for _, w in items)])
        self.vocabulary = np.unique(np.concatenate([np.empty(0, np.uint64), *(w for _, w in items)]))
        coded = [(name, np.searchsorted(self.vocabulary, words)) for name, words in items]
        self.pairs = np.unique(np.concatenate([np.empty(0, np.int64), *(self.pair(w[:-1], w[1:]) for _, w in coded)]))

        self.length, self.link = [0], [-1]
        self.follow: list[dict[int, int]] = [{}]
        ends = []
        for name, words in coded:
            state, prefixes = 0, []
            for word in words.tolist():
                state = self._extend(state, word)
                prefixes.append(state)
            ends.append((name, prefixes))

        # The class of a state's last ``window`` words, and the items that have them.
        self.window_class = list(range(len(self.length)))
        for state in sorted(range(1, len(self.length)), key=self.length.__getitem__):
            if self.length[self.link[state]] >= window:
                self.window_class[state] = self.window_class[self.link[state]]
        self.items: dict[int, set[str]] = defaultdict(set)
        self.short_items: dict[int, set[tuple[int, str]]] = defaultdict(set)
        for name, prefixes in ends:
            if len(prefixes) < window:
                self.short_items[self._class_of(prefixes[-1], len(prefixes))].add((len(prefixes), name))
            for state in prefixes[window - 1:]:
                self.items[self.window_class[state]].add(name)

    def pair(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return a * np.int64(len(self.vocabulary)) + b

    def _class_of(self, state: int, length: int) -> int:
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def _new(self, length: int, link: int, follow: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.follow.append(follow)
        return len(self.length) - 1

    def _split(self, state: int, word: int) -> int:
        """The state for ``state`` and ``word``, made its own if longer strings share it."""
        target = self.follow[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        twin = self._new(self.length[state] + 1, self.link[target], dict(self.follow[target]))
        self.link[target] = twin
        while state >= 0 and self.follow[state].get(word) == target:
            self.follow[state][word] = twin
            state = self.link[state]
        return twin

    def _extend(self, state: int, word: int) -> int:
        if word in self.follow[state]:
            return self._split(state, word)
        added = self._new(self.length[state] + 1, 0, {})
        while state >= 0 and word not in self.follow[state]:
            self.follow[state][word] = added
            state = self.link[state]
        if state >= 0:
            self.link[added] = self._split(state, word)
        return added

    def read(self, words: list[int]) -> Iterator[tuple[int, int, str]]:
        """Leaks in a run of words: index after the last word, number of words, item."""
        state = matched = 0
        for at, word in enumerate(words, 1):
            while state and word not in self.follow[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.follow[state]:
                state, matched = self.follow[state][word], matched + 1
            if matched >= self.window:
                for item in self.items[self.window_class[self._class_of(state, matched)]]:
                    yield at, self.window, item
            if self.short_items:
                above = self._class_of(state, matched) if matched else 0
                while above:
                    for size, item in self.short_items.get(above, ()):
                        if size <= matched:
                            yield at, size, item
                    above = self.link[above]

    def search(self, data: np.ndarray, offsets: np.ndarray) -> tuple[dict[int, set[str]], list[tuple[int, int, int]]]:
        """Items found in each document of a block, and the document, first and last byte of what they cover."""
        starts, ends, first = find_words(data, offsets, ALPHANUMERIC)
        found, spans = defaultdict(set), []
        if not len(starts) or not len(self.vocabulary):
            return found, spans
        hashes, docs = hash_spans(data, starts, ends), doc_of(first)
        code = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[code] == hashes
        near = np.flatnonzero(known[1:] & known[:-1] & (docs[1:] == docs[:-1]))
        linked = np.zeros(len(code) + 1, bool)  # to the word before
        linked[near[np.isin(self.pair(code[near], code[near + 1]), self.pairs)] + 1] = True
        heads = np.flatnonzero(known & ~linked[:-1])
        breaks = np.flatnonzero(~linked[1:]) + 1
        tails = breaks[np.searchsorted(breaks, heads, "right")] if len(heads) else heads
        long_enough = tails - heads >= self.shortest
        for head, tail in zip(heads[long_enough].tolist(), tails[long_enough].tolist()):
            doc = int(docs[head])
            for at, size, item in self.read(code[head:tail].tolist()):
                found[doc].add(item)
                begin, end = int(starts[head + at - size]), int(ends[head + at - 1])
                if spans and spans[-1][0] == doc and begin <= spans[-1][2]:
                    last = spans.pop()
                    begin, end = min(begin, last[1]), max(end, last[2])
                spans.append((doc, begin, end))
        return found, spans


def item_words(texts: list[str]) -> list[np.ndarray]:
    """Hashes of the normalised words of each text."""
    result: list[np.ndarray] = []
    for _, data, offsets in text_blocks([pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])]):
        data = LOWER[data]
        starts, ends, first = find_words(data, offsets, ALPHANUMERIC)
        result += np.split(hash_spans(data, starts, ends), first[1:-1])
    return result


def with_leaks(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with ``leaks`` (byte spans found in test items, which may overlap) and ``leaked_items`` (their ids).

    ``items`` has ``item_id`` and ``text``; items without an id or without words are passed over, and an id
    that is repeated counts once. Without items nothing is found. A NULL text has no leaks.
    """
    items = items.select(F.col("item_id").cast("string").alias("item_id"), "text").filter("item_id IS NOT NULL")
    size = items.agg(F.sum(F.size(F.split("text", r"\s+")))).first()[0] or 0
    blocks = max(1, -(-size // ITEM_WORDS))
    context, tables = docs.sparkSession.sparkContext, StoredTables(docs.sparkSession, "leaks")
    empty = F.array().cast("array<struct<start:int,end:int>>")
    found = docs.withColumns({"leaks": empty, "leaked_items": F.array().cast("array<string>")})
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        automaton = context.broadcast(ItemAutomaton(zip((r.item_id for r in part), item_words([r.text for r in part])), window))

        def search(batches: Iterator[pa.RecordBatch], automaton=automaton) -> Iterator[pa.RecordBatch]:
            for rows, data, offsets in text_blocks(batches):
                matches, spans = automaton.value.search(LOWER[data], offsets)
                if matches:
                    leaks, names = rows.column("leaks").to_pylist(), rows.column("leaked_items").to_pylist()
                    for doc, begin, end in spans:
                        leaks[doc].append({"start": begin - int(offsets[doc]), "end": end - int(offsets[doc])})
                    for doc, more in matches.items():
                        names[doc] = sorted({*names[doc], *more})
                    for name, values in (("leaks", leaks), ("leaked_items", names)):
                        at = rows.schema.get_field_index(name)
                        rows = rows.set_column(at, rows.schema.field(at), pa.array(values, rows.schema.field(at).type))
                yield rows

        found = found.mapInArrow(search, found.schema)
        if block + 1 < blocks:  # one automaton at a time in a task's memory
            found = tables.next_round(found)
    return found


def _hit_words(data: np.ndarray, offsets: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words of each document, and those inside the spans."""
    starts, _, first = find_words(data, offsets, ALPHANUMERIC)
    covered = np.zeros(len(starts) + 1, np.int64)
    np.add.at(covered, np.searchsorted(starts, start), 1)
    np.add.at(covered, np.searchsorted(starts, end), -1)
    return np.diff(first), sums_by_doc(np.cumsum(covered)[:-1] > 0, first)


def measure_leaks(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, n_words, n_hit, leaked_items`` of every document."""
    source = docs.select("doc_id", F.col("text").cast("string").alias("text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            _, start, end = merged_spans(rows.column("leaks"), offsets)
            words, hit = _hit_words(data, offsets, start, end)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(words), pa.array(hit),
                                              rows.column("leaked_items")], ["doc_id", "n_words", "n_hit", "leaked_items"])

    kind = source.schema["doc_id"].dataType.simpleString()
    return with_leaks(source, items, window).mapInArrow(
        measure, f"doc_id {kind}, n_words long, n_hit long, leaked_items array<string>")


def remove_leaks(docs: DataFrame, items: DataFrame, window: int = WINDOW, max_share: float = 0.5) -> DataFrame:
    """``docs`` without the passages of test items; a document goes if they are over ``max_share`` of its words."""

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            _, start, end = merged_spans(rows.column("leaks"), offsets)
            if len(start):
                words, hit = _hit_words(data, offsets, start, end)
                rows, _ = replace_text(rows, *cut_spans(data, offsets, start, end))
                rows = rows.filter(pa.array(hit <= max_share * words))
            yield rows.drop_columns(["leaks", "leaked_items"])

    found = with_leaks(pack_rows(docs), items, window)
    return unpack_rows(found.mapInArrow(remove, found.drop("leaks", "leaked_items").schema), docs.columns)
