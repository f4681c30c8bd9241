"""A document classifier over learned vectors of hashed words and character runs.

Every word, pair of neighbouring words and run of two to four characters
within a word is hashed to a bucket with a learned vector.  A document is the
mean of its vectors, and a softmax layer turns that into class probabilities.
Vectors and layer are trained together by stochastic gradient descent.

Training reads a bounded sample of the labelled documents, in one task.
Since a document's logits are the mean of its buckets' logits, scoring needs
just one small table, whatever the vectors' size, and handles whole texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkfit.llm.texts import doc_of, find_words, hash_spans, text_blocks

RUN_LENGTHS = (2, 3, 4)
# Buckets with a meaning of their own; hashes fill the rest.
EVERY_DOCUMENT, SAME_WORD_AGAIN, FIRST_HASHED = 0, 1, 2


@dataclass(frozen=True)
class Classifier:
    """Logits of each bucket, one column for each class."""

    classes: tuple[int, ...]
    logits: np.ndarray


def hashed_features(data: np.ndarray, offsets: np.ndarray, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Document and bucket of all features, one kind of feature at a time. Every document has at least one."""
    docs = np.arange(len(offsets) - 1)
    yield docs, np.full(len(docs), EVERY_DOCUMENT)
    starts, ends, first = find_words(data, offsets)
    if not len(starts):
        return
    span = np.uint64(buckets - FIRST_HASHED)
    word_doc, codes = doc_of(first), hash_spans(data, starts, ends)
    yield word_doc, (codes % span).astype(np.int64) + FIRST_HASHED
    pair = np.flatnonzero(word_doc[:-1] == word_doc[1:])
    both = ((codes[pair] * np.uint64(3) + codes[pair + 1]) % span).astype(np.int64) + FIRST_HASHED
    yield word_doc[pair], np.where(codes[pair] == codes[pair + 1], SAME_WORD_AGAIN, both)
    # Characters start at bytes that don't continue one; a run must end within the word it starts in.
    chars = np.flatnonzero((data & 0xC0) != 0x80)
    word = np.searchsorted(starts, chars, "right") - 1
    inside = (word >= 0) & (chars < ends[word])
    chars, word = chars[inside], word[inside]
    after = np.append(chars[1:], len(data))
    for length in RUN_LENGTHS:
        head = np.flatnonzero(word[:len(word) - length + 1] == word[length - 1:])
        stop = np.minimum(after[head + length - 1], ends[word[head]])
        yield word_doc[word[head]], (hash_spans(data, chars[head], stop) % span).astype(np.int64) + FIRST_HASHED


def _feature_shares(batches: Iterable[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """The distinct buckets of each document and their shares of its features."""
    for rows, data, offsets in text_blocks(batches):
        found = list(hashed_features(data, offsets, buckets))
        keys, counts = np.unique(np.concatenate([doc * buckets + bucket for doc, bucket in found]), return_counts=True)
        doc = keys // buckets
        cuts = np.searchsorted(doc, np.arange(rows.num_rows + 1)).astype(np.int32)
        shares = (counts / np.bincount(doc, counts)[doc]).astype(np.float32)
        columns = [pa.ListArray.from_arrays(pa.array(cuts), pa.array(v)) for v in ((keys % buckets).astype(np.int32), shares)]
        yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in ("turn", "label")), *columns],
                                         ["turn", "label", "buckets", "shares"])


def fit(examples: list[tuple[int, np.ndarray, np.ndarray]], n_classes: int, buckets: int, size: int, epochs: int,
        rate: float, seed: int) -> np.ndarray:
    """Logits of each bucket after gradient descent over ``examples`` of (class, buckets, shares)."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / size, 1 / size, (buckets, size)).astype(np.float32)
    layer = np.zeros((n_classes, size), np.float32)
    steps, step = max(epochs * len(examples), 1), 0
    for _ in range(epochs):
        for at in rng.permutation(len(examples)):
            label, found, shares = examples[at]
            mean = shares @ vectors[found]
            logits = layer @ mean
            slope = np.exp(logits - logits.max())
            slope /= slope.sum()
            slope[label] -= 1
            slope *= rate * (1 - step / steps)
            step += 1
            back = slope @ layer
            layer -= np.outer(slope, mean)
            vectors[found] -= np.outer(shares, back)
    return vectors @ layer.T


def train(docs: DataFrame, labels: DataFrame, label: str, max_examples: int = 10_000, buckets: int = 1 << 17,
          size: int = 16, epochs: int = 8, rate: float = 0.5, seed: int = 0) -> Classifier:
    """Learn the integer column ``label`` of ``labels`` (by ``doc_id``) from the texts of ``docs``.

    At most ``max_examples`` labelled documents are used, drawn by a hash of their ids. NULL labels, ids with differing
    labels and labels without a document teach nothing; a NULL text is an empty one. Without examples there are no
    classes.
    """
    agreed = labels.filter(F.col(label).isNotNull()).groupBy("doc_id").agg(
        F.min(label).cast("int").alias("label"), F.max(label).cast("int").alias("other")).filter("label = other")
    drawn = agreed.select("doc_id", "label", F.xxhash64("doc_id", F.lit(seed)).alias("turn")).orderBy(
        "turn", "doc_id").limit(max_examples)
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(drawn), "doc_id")
    shares = texts.select("turn", "label", "text").mapInArrow(
        lambda batches: _feature_shares(batches, buckets), "turn long, label int, buckets array<int>, shares array<float>")

    def learn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [(y.as_py(), b.values.to_numpy(), s.values.to_numpy())
                 for batch in batches for y, b, s in zip(*(batch.column(c) for c in ("label", "buckets", "shares")))]
        classes = sorted({example[0] for example in found})
        logits = fit([(classes.index(y), b, s) for y, b, s in found], len(classes), buckets, size, epochs, rate, seed)
        yield pa.RecordBatch.from_arrays([pa.array([classes], pa.list_(pa.int32())), pa.array([logits.tobytes()])],
                                         ["classes", "logits"])

    # Repeated documents could exceed the bound again; the sort also makes the result repeatable.
    examples = shares.orderBy("turn", F.hash("buckets")).limit(max_examples)
    model = examples.coalesce(1).mapInArrow(learn, "classes array<int>, logits binary").collect()[0]
    logits = np.frombuffer(model.logits, np.float32).reshape(buckets, -1)
    return Classifier(tuple(model.classes), logits)


def score(docs: DataFrame, model: Classifier) -> DataFrame:
    """``doc_id`` and ``probabilities`` (one for each of the model's classes, in order) of every document.

    NULL and empty texts get the probabilities of a document without words. Repeated rows are scored each time; other
    columns are ignored. A model without classes gives no probabilities.
    """
    logits, n_classes = model.logits, len(model.classes)

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            sums, counts = np.zeros((n_classes, rows.num_rows)), np.zeros(rows.num_rows)
            for doc, bucket in hashed_features(data, offsets, len(logits)):
                counts += np.bincount(doc, minlength=rows.num_rows)
                for k in range(n_classes):
                    sums[k] += np.bincount(doc, logits[bucket, k], rows.num_rows)
            mean = sums / counts
            odds = np.exp(mean - mean.max(axis=0, initial=-np.inf))
            flat = pa.array((odds / odds.sum(axis=0)).T.ravel())
            cuts = pa.array(np.arange(rows.num_rows + 1, dtype=np.int32) * n_classes)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.ListArray.from_arrays(cuts, flat)],
                                             ["doc_id", "probabilities"])

    narrow = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    id_type = narrow.schema["doc_id"].dataType.simpleString()
    return narrow.mapInArrow(judge, f"doc_id {id_type}, probabilities array<double>")


def probability(docs: DataFrame, model: Classifier, label: int) -> DataFrame:
    """``doc_id`` and the ``probability`` of one class; 0 if the model never saw it."""
    scored = score(docs, model)
    share = F.col("probabilities")[model.classes.index(label)] if label in model.classes else F.lit(0.0)
    return scored.select("doc_id", share.alias("probability"))
