"""Rule-based quality filter that runs cheap, selective rules first.

A document is rejected by the first rule it fails, so the order of the rules
decides how much work is done, never which documents stay.  Each rule's cost
and rejection rate are measured on a sample, and rules run by rejections per
unit of cost.  Later rules see only what earlier ones let through.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkfit.llm.texts import (NOT_SPACE, concat_ranges, doc_of, find_words, hash_spans, mix, sums_by_doc,
                               text_blocks)

# Documents on which rule cost and selectivity are measured. The order found never changes a verdict.
SAMPLE_ROWS = 500

SYMBOL = np.zeros(256, dtype=bool)
SYMBOL[list(b"#*$%&|<>")] = True


class Measures:
    """Counts of a block of documents, each computed when a rule first asks for it."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets
        self._known: dict[str, np.ndarray] = {}

    def __getitem__(self, name: str) -> np.ndarray:
        if name not in self._known:
            self._known[name] = getattr(self, f"_{name}")()
        return self._known[name]

    def only(self, docs: np.ndarray) -> "Measures":
        """The same measures for some of the documents; what is known already is carried over."""
        if len(docs) == len(self.offsets) - 1:
            return self
        lengths = np.diff(self.offsets)[docs]
        part = Measures(self.data[concat_ranges(self.offsets[docs], lengths)],
                        np.concatenate(([0], np.cumsum(lengths))))
        part._known = {k: v[docs] for k, v in self._known.items() if not k.startswith("all_")}
        return part

    def _all_words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return find_words(self.data, self.offsets, NOT_SPACE)

    def _all_hashes(self) -> np.ndarray:
        starts, ends, _ = self["all_words"]
        return hash_spans(self.data, starts, ends)

    def _n_words(self) -> np.ndarray:
        return np.diff(self["all_words"][2])

    def _word_chars(self) -> np.ndarray:
        characters = NOT_SPACE[self.data] & ((self.data & 0xC0) != 0x80)
        return sums_by_doc(characters, self.offsets)

    def _n_symbols(self) -> np.ndarray:
        return sums_by_doc(SYMBOL[self.data], self.offsets)

    def _n_lines(self) -> np.ndarray:
        return np.bincount(self["all_lines"][1], minlength=len(self.offsets) - 1)

    def _all_lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Hash and document of each line that has a word."""
        not_break = np.ones(256, bool)
        not_break[10] = False
        starts, ends, first = find_words(self.data, self.offsets, not_break)
        words_before = np.searchsorted(self["all_words"][0], np.stack((starts, ends)))
        has_word = words_before[0] < words_before[1]
        return hash_spans(self.data, starts[has_word], ends[has_word]), doc_of(first)[has_word]

    def _n_dup_lines(self) -> np.ndarray:
        """Lines equal to an earlier line of the document: all lines less the distinct ones."""
        hashes, docs = self["all_lines"]
        distinct = np.unique(mix(hashes + docs.astype(np.uint64)), return_index=True)[1]
        return self["n_lines"] - np.bincount(docs[distinct], minlength=len(self.offsets) - 1)

    def _n_repeat_words(self) -> np.ndarray:
        """Words inside a three-word window that occurs at least twice in the document."""
        h, first = self["all_hashes"], self["all_words"][2]
        covered = np.zeros(len(h), bool)
        if len(h) >= 3:
            docs = doc_of(first).astype(np.uint64)
            window = mix(mix(mix(h[:-2] + docs[:-2]) + h[1:-1]) + h[2:])
            at = np.flatnonzero(docs[:-2] == docs[2:])
            order = at[np.argsort(window[at])]
            same = window[order[1:]] == window[order[:-1]]
            repeated = np.zeros(len(h), bool)
            repeated[order[1:][same]] = repeated[order[:-1][same]] = True
            covered = repeated.copy()
            covered[1:] |= repeated[:-1]
            covered[2:] |= repeated[:-2]
        return sums_by_doc(covered, first)


@dataclass(frozen=True)
class Rule:
    """Rejects the documents for which ``fails`` is true."""

    name: str
    fails: Callable[[Measures], np.ndarray] = field(compare=False)


DEFAULT_RULES: tuple[Rule, ...] = (
    Rule("too_few_words", lambda m: m["n_words"] < 50),
    Rule("repeated_windows", lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"]),
    Rule("word_length", lambda m: (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 15 * m["n_words"])),
    Rule("symbols", lambda m: 10 * m["n_symbols"] > 3 * m["n_words"]),
    Rule("repeated_lines", lambda m: 2 * m["n_dup_lines"] > m["n_lines"]),
)


def order_rules(docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, text: str = "text",
                sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """``rules`` by rejections per second of work, highest first, measured on ``sample_rows`` documents.

    Every rule is timed on fresh measures, so a shared count is charged to each rule that needs it.
    An empty table leaves the rules as they are.
    """
    sample = [r[0] for r in docs.select(text).limit(sample_rows).collect()]
    if not sample:
        return list(rules)
    batch = pa.RecordBatch.from_arrays([pa.array(sample, pa.string())], ["text"])
    blocks = [(data, offsets) for _, data, offsets in text_blocks([batch])]

    def worth(rule: Rule) -> float:
        began, rejected = time.perf_counter(), 0
        for data, offsets in blocks:
            rejected += int(rule.fails(Measures(data, offsets)).sum())
        return rejected / max(time.perf_counter() - began, 1e-9)

    return sorted(rules, key=worth, reverse=True)


def first_failed(measures: Measures, rules: Sequence[Rule]) -> np.ndarray:
    """Index of the rule that rejects each document, -1 for none; a rule sees only what is left."""
    verdict = np.full(len(measures.offsets) - 1, -1)
    left = np.arange(len(verdict))
    for i, rule in enumerate(rules):
        if not len(left):
            break
        fails = rule.fails(measures)
        verdict[left[fails]] = i
        stay = np.flatnonzero(~fails)
        left, measures = left[stay], measures.only(stay)
    return verdict


def filter_documents(docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, text: str = "text") -> DataFrame:
    """The documents that pass every rule, with all their columns.

    A NULL or empty text has no words.  Repeated rows are judged alike, and an empty table stays empty.
    """
    ordered = order_rules(docs, rules, text)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches, text):
            yield rows.filter(pa.array(first_failed(Measures(data, offsets), ordered) < 0))

    return docs.mapInArrow(keep, docs.schema)


def judge_documents(docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Measures and verdict of every document, one row each: which rule rejected it, NULL when it is kept."""
    ordered = order_rules(docs, rules, text)
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [r.name for r in ordered]
        for rows, data, offsets in text_blocks(batches):
            measures = Measures(data, offsets)
            columns = [pa.array(measures[c].astype(np.int64)) for c in counts]
            verdict = first_failed(measures, ordered)
            failed = pa.array([names[i] if i >= 0 else None for i in verdict], pa.string())
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *columns, failed],
                                             ["doc_id", *counts, "failed_rule"])

    schema = ", ".join([f"doc_id {kind}", *(f"{c} long" for c in counts), "failed_rule string"])
    return source.mapInArrow(judge, schema)
