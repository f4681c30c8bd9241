"""Hard negatives, quality scores and target-like samples against plain versions and held-out labels."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from perkfit.llm import hard_negatives, importance, subword_classifier
from tests.llm.texts import as_table, lower_ascii, odd_documents

ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def test_drawn_documents_match_a_plain_version(spark):
    texts = odd_documents(count=90)
    target = {1: "the house stands 漢字 漢字", 2: None, 3: "A LICENCE of dé"}

    def runs(text):
        words = ALPHANUMERIC.findall(lower_ascii(text))
        return [zlib.crc32(" ".join(words[i:i + n]).encode()) % 50 for n in (1, 2) for i in range(len(words) - n + 1)], len(words)

    corpus = Counter(b for t in texts.values() for b in runs(t)[0])
    wanted = Counter(b for t in target.values() for b in runs(t)[0])
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * (corpus.total() + 50) / ((corpus[b] + 1) * (wanted.total() + 50))))
            for b in range(50)}
    expected = {}
    for doc, text in texts.items():
        found, words = runs(text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        share = (int(hashlib.sha256(f"7:{doc}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
        expected[doc] = [words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log(share))), None]
    fit = sorted((d for d in texts if expected[d][0] >= 5), key=lambda d: (-expected[d][3], d))
    for rank, doc in enumerate(fit[:30 * len(fit) // 100], 1):
        expected[doc][4] = rank

    drawn = importance.resample(as_table(spark, texts), as_table(spark, target), percent=30, min_words=5, buckets=50, seed=7)
    assert {r[0]: list(r[1:]) for r in drawn.collect()} == expected


def test_sampling_empty_and_repeated_rows(spark):
    docs = as_table(spark, {1: "one two three", 2: None})
    empty = docs.limit(0)
    assert importance.resample(empty, docs, 50).count() == 0
    twice = importance.resample(docs.union(docs).withColumn("rank", F.lit("x")), empty, 100, min_words=1).collect()
    assert sorted((r.doc_id, r["rank"]) for r in twice if r["rank"]) == [(1, 1), (1, 2)] and len(twice) == 4


def test_classifier_on_held_out_documents(spark):
    """Made-up texts: poor ones have signs stuck to their words or repeat one word."""
    rnd = random.Random(3)
    vocabulary = ["".join(rnd.choice("aeinrst") for _ in range(rnd.randrange(2, 9))) for _ in range(400)]
    texts, labels = {0: None, 1: "", 2: "x" * 700_000}, []
    for doc in range(10, 610):
        words, poor = [rnd.choice(vocabulary) for _ in range(rnd.randrange(5, 80))], doc % 4 == 0
        if poor:
            words = [w + "&&&" for w in words] if doc % 8 else [words[0]] * len(words)
        texts[doc] = " ".join(words)
        labels.append((doc, int(not poor)))
    labels += [(10, 0), (11, None), (9999, 1)]  # contradicts, says nothing, has no text
    docs, table = as_table(spark, texts), spark.createDataFrame(labels, "doc_id long, good int")
    model = subword_classifier.train(docs, table.filter("doc_id % 5 != 0"), "good", buckets=1 << 14)
    scores = {r.doc_id: r.probability for r in subword_classifier.probability(docs, model, 1).collect()}
    assert scores.keys() == texts.keys() and all(0 <= p <= 1 for p in scores.values()) and scores[0] == scores[1]
    held_out = [(scores[d], d % 4 != 0) for d in texts if d >= 10 and d % 5 == 0]
    assert sum((p > 0.5) == good for p, good in held_out) >= 0.97 * len(held_out)


def test_classifier_without_examples(spark):
    docs = as_table(spark, {1: "some text"})
    labels = spark.createDataFrame([(1, None)], "doc_id long, good int")
    model = subword_classifier.train(docs, labels, "good", buckets=64)
    assert model.classes == ()
    assert [tuple(r) for r in subword_classifier.probability(docs, model, 1).collect()] == [(1, 0.0)]
    assert subword_classifier.score(docs.limit(0), model).count() == 0


def plain_negatives(rows, is_anchor, positives=5, negatives=10):
    kept = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v in rows
            if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)}
    expected = []
    for anchor, (label, vector) in kept.items():
        if not is_anchor(anchor):
            continue
        score = {i: sum(a * b for a, b in zip(vector, v)) for i, (_, v) in kept.items()}
        ranked = sorted(kept, key=lambda i: (-score[i], i))
        for positive in [i for i in ranked if i != anchor and kept[i][0] == label][:positives]:
            window = [i for i in ranked if kept[i][0] != label and 30 * score[positive] <= 100 * score[i] <= 90 * score[positive]]
            expected += [(anchor, positive, rank, i, score[positive], score[i]) for rank, i in enumerate(window[:negatives], 1)]
    return sorted(expected)


def clustered_rows(count, seed=5):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, 8))
    picks = rng.integers(0, 6, count)
    vectors = (centres[picks] + rng.normal(scale=0.3, size=(count, 8))).astype(np.float32)
    return [(i, int(p + (i % 7 == 0)), v.tolist()) for i, (p, v) in enumerate(zip(picks, vectors))]


def test_hard_negatives_match_a_plain_version(spark):
    rows = clustered_rows(400)
    rows += [(1000 + i, 9 - i % 2, rows[1][2]) for i in range(40)]  # copies of one vector tie
    rows += [(2000, None, rows[0][2]), (2010, 1, None), (2020, 1, [0.5, None]), (2030, 1, [float("nan")] * 8), (None, 1, [1.0]),
             (2040, 2, [0.5, 0.25]), (2050, 3, []), (2060, 4, [float("inf")] * 8), (2070, 77, [0.1] * 8)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, embedding array<float>, score string")
    found = hard_negatives.mine(table.union(table.limit(50)), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == plain_negatives(rows, lambda i: i % 10 == 0)
    assert hard_negatives.mine(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0
    assert hard_negatives.mine(table, F.lit(False)).count() == 0


def test_bounds_spare_most_scores_of_clustered_vectors():
    rows = clustered_rows(30_000)
    vectors = np.floor(256 * np.array([v for _, _, v in rows]))
    ids, labels = np.arange(len(rows)), np.array([label for _, label, _ in rows])
    anchors = np.flatnonzero((labels == 2) & (ids % 40 == 0))
    order, parent, edges = hard_negatives.spanning_tree(vectors[anchors])
    at = anchors[order]
    everything = [[{"bottom": -hard_negatives.ANY_SCORE, "top": hard_negatives.ANY_SCORE}]] * len(at)
    table = pa.table({"vec_id": at, "label": labels[at], "place": np.arange(len(at)), "parent": parent, "edge": edges,
                      "vector": vectors[at].astype(np.int32).tolist(), "windows": everything})
    group = hard_negatives.AnchorGroup(table, same_label=True, keep=5)
    for start in range(0, len(rows), 1000):
        part = slice(start, start + 1000)
        group.pass_by(ids[part], labels[part], vectors[part])
    assert group.scored < 0.5 * len(at) * (labels == 2).sum()
    for a, found in zip(at, group.found):
        scores = vectors @ vectors[a]
        others = [i for i in np.lexsort((ids, -scores)) if labels[i] == 2 and i != a][:5]
        assert found[0].tolist() == others
