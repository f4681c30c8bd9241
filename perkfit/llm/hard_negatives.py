"""Hard negatives for contrastive training: rows of another label that score close to an anchor's positives.

Scores are inner products of vectors rounded to integers, so they are exact
and ties break the same way everywhere.  Anchors are a stated set of queries.
They are dealt into small groups, and the anchors of a group that share a
label are joined by a spanning tree of shortest distances, rooted at the zero
vector.  Walking the tree, a row's score at an anchor lies within its score at
the parent, plus or minus the edge's length times the row's own length.  Only
rows whose range overlaps a window that the anchor still looks in are scored;
for the others the range grows by the next edge.

Rows and anchors meet in a grid: each task holds a few thousand anchors, lets a
share of the rows pass by and keeps only the best rows of each anchor.  There
are two such passes, one for positives and one for negatives, as the windows of
the negatives depend on an anchor's positives among all rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perkfit.functions.stored import StoredTables
from perkfit.llm.texts import concat_ranges

TREE_ANCHORS = 512      # anchors joined by one tree; each keeps a range for every row that passes by at once
TREES_TOGETHER = 16     # trees whose anchors one task holds
SHARE_ROWS = 1 << 17    # rows that pass by in one task
ROWS_AT_ONCE = 4096
LONGEST = float(1 << 26)  # products of shorter vectors are exact in floating point
ANY_SCORE = 1 << 53

TREE = "deal long, label int, place int, parent int, edge double, vec_id long, vector array<int>"
FOUND = "anchor_id long, vec_id long, score long"


def rounded_rows(rows: DataFrame, scale: float) -> DataFrame:
    """``vec_id, label, vector`` with each component multiplied by ``scale`` and rounded down.

    Leaves out rows with a NULL id, label, vector or component, with a component that isn't finite, or with a rounded
    vector of length 2**26 or more. Rows with one id count once, as the least of them by label and vector.
    """
    scaled = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("int").alias("label"),
                         F.transform("embedding", lambda x: x.cast("double") * scale).alias("scaled"))
    length = F.aggregate("scaled", F.lit(0.0), lambda total, x: total + F.pow(F.floor(x).cast("double"), F.lit(2.0)))
    finite = F.forall("scaled", lambda x: F.abs(x) < LONGEST) & (length < LONGEST ** 2)  # NaN is above any number
    whole = scaled.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    row = F.struct("label", F.transform("scaled", lambda x: F.floor(x).cast("int")).alias("vector"))
    return whole.groupBy("vec_id").agg(F.min(row).alias("row")).select("vec_id", "row.*")


def as_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """One row for each vector, cut or filled with zeros to ``width``."""
    lengths = vectors.value_lengths().to_numpy()
    row, place = np.repeat(np.arange(len(lengths)), lengths), concat_ranges(np.zeros(len(lengths), np.int64), lengths)
    matrix, inside = np.zeros((len(lengths), width)), place < width
    matrix[row[inside], place[inside]] = vectors.flatten().to_numpy()[inside]
    return matrix


def spanning_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The shortest tree over ``vectors`` and the zero vector, its root.

    Returns the vectors in the order they join the tree, and for each the place of its parent in that order (-1: the
    root) and its distance from it.
    """
    squares = np.einsum("ij,ij->i", vectors, vectors)
    nearest, parent, outside = squares.copy(), np.full(len(vectors), -1), np.ones(len(vectors), bool)
    order, edges = np.empty(len(vectors), np.int64), np.empty(len(vectors))
    for place in range(len(vectors)):
        at = order[place] = np.argmin(np.where(outside, nearest, np.inf))
        outside[at], edges[place] = False, math.sqrt(nearest[at])
        apart = np.maximum(squares + squares[at] - 2 * (vectors @ vectors[at]), 0)
        closer = outside & (apart < nearest)
        nearest[closer], parent[closer] = apart[closer], place
    return order, parent[order], edges


def anchor_trees(anchors: DataFrame, deals: int) -> DataFrame:
    """Deal the anchors evenly and join those of a deal and label by a spanning tree."""
    def join(group: pa.Table) -> pa.Table:
        vectors = group.column("vector").combine_chunks()
        order, parent, edges = spanning_tree(as_matrix(vectors, max(vectors.value_lengths().to_pylist())))
        group = group.take(order)
        places = [np.arange(len(order), dtype=np.int32), parent.astype(np.int32), edges]
        return pa.Table.from_arrays([*(group.column(c) for c in ("deal", "label")), *map(pa.array, places),
                                     *(group.column(c) for c in ("vec_id", "vector"))],
                                    ["deal", "label", "place", "parent", "edge", "vec_id", "vector"])

    dealt = anchors.withColumn("deal", F.pmod(F.xxhash64("vec_id"), F.lit(deals)))
    return dealt.groupBy("deal", "label").applyInArrow(join, TREE)


def first_in_windows(scores: np.ndarray, ids: np.ndarray, windows: np.ndarray, keep: int) -> tuple[np.ndarray, int]:
    """The first ``keep`` rows of each window (bottom, top), and the least score that could still enter one."""
    order = np.lexsort((ids, -scores))
    falling, chosen, least = -scores[order], np.zeros(len(order), bool), ANY_SCORE
    for bottom, top in windows:
        begin, end = np.searchsorted(falling, -top), np.searchsorted(falling, -bottom, "right")
        chosen[begin:min(begin + keep, end)] = True
        least = min(least, bottom if end < begin + keep else -falling[begin + keep - 1])
    return order[chosen], least


class AnchorGroup:
    """The anchors that one task holds, and the first rows in each anchor's windows so far."""

    def __init__(self, anchors: pa.Table, same_label: bool, keep: int):
        vectors = anchors.column("vector").combine_chunks()
        self.width = max(vectors.value_lengths().to_pylist())
        self.vectors, self.same_label, self.keep = as_matrix(vectors, self.width), same_label, keep
        self.ids, self.labels, self.places, self.parents, self.edges = (
            anchors.column(c).to_numpy() for c in ("vec_id", "label", "place", "parent", "edge"))
        self.windows = [np.array([(w["bottom"], w["top"]) for w in row]) for row in anchors.column("windows").to_pylist()]
        self.least = [w[:, 0].min() for w in self.windows]
        self.found = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(self.ids)
        self.scored = 0

    def pass_by(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Show the rows to every anchor."""
        lengths = np.sqrt(np.einsum("ij,ij->i", vectors, vectors)) * (1 + 1e-9)  # covers rounding of roots
        middle, reach = np.zeros((2, self.places.max() + 2, len(ids)))  # the last place is the root's
        for a, (place, parent) in enumerate(zip(self.places, self.parents)):
            middle[place], reach[place] = middle[parent], reach[parent] + self.edges[a] * lengths
            top = self.windows[a][:, 1].max()
            near = (middle[place] + reach[place] >= self.least[a]) & (middle[place] - reach[place] <= top)
            at = np.flatnonzero(near & ((labels == self.labels[a]) == self.same_label) & (ids != self.ids[a]))
            scores = vectors[at] @ self.vectors[a]
            middle[place, at], reach[place, at] = scores, 0
            self.scored += len(at)
            hit = np.flatnonzero((scores >= self.least[a]) & (scores <= top))
            if len(hit):
                ids_so_far, scores_so_far = self.found[a]
                all_ids = np.concatenate((ids_so_far, ids[at[hit]]))
                all_scores = np.concatenate((scores_so_far, scores[hit].astype(np.int64)))
                first, self.least[a] = first_in_windows(all_scores, all_ids, self.windows[a], self.keep)
                self.found[a] = all_ids[first], all_scores[first]

    def result(self) -> pa.RecordBatch:
        ids, scores = (np.concatenate(side) for side in zip(*self.found))
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(self.ids, [len(f[0]) for f in self.found])), pa.array(ids), pa.array(scores)],
            ["anchor_id", "vec_id", "score"])


def first_rows(trees: DataFrame, rows: DataFrame, groups: int, shares: int, same_label: bool, keep: int) -> DataFrame:
    """For each anchor, rows that hold the first ``keep`` of each of its ``windows``, from every share of the rows."""
    def meet(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, waiting, group = None, [], None
        for batch in batches:
            cells, is_row = batch.column("cell").to_numpy(), batch.column("is_row").to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero((np.diff(cells) != 0) | (np.diff(is_row.astype(int)) != 0)) + 1), len(cells)]
            for start, end in zip(cuts, cuts[1:]):
                part = batch.slice(start, end - start)
                if cells[start] != cell:
                    if group:
                        yield group.result()
                    cell, waiting, group = cells[start], [], None
                if not is_row[start]:
                    waiting.append(part)
                    continue
                if waiting:
                    group, waiting = AnchorGroup(pa.Table.from_batches(waiting), same_label, keep), []
                for at in range(0, part.num_rows if group else 0, ROWS_AT_ONCE):
                    some = part.slice(at, ROWS_AT_ONCE)
                    group.pass_by(*(some.column(c).to_numpy() for c in ("vec_id", "label")),
                                  as_matrix(some.column("vector"), group.width))
        if group:
            yield group.result()

    def cells(group: Column, share: Column) -> Column:
        return group * shares + share

    share = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(shares))
    held = trees.select(F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"), "*").withColumn(
        "cell", cells(F.floor(F.col("deal") / TREES_TOGETHER), F.col("share"))).drop("share")
    passing = rows.select(F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"), "*").withColumn(
        "cell", cells(F.col("group"), share)).drop("group")
    both = held.withColumn("is_row", F.lit(False)).unionByName(passing.withColumn("is_row", F.lit(True)), allowMissingColumns=True)
    return both.repartition(groups * shares, "cell").sortWithinPartitions(
        "cell", "is_row", "deal", "label", "place").mapInArrow(meet, FOUND)


def mine(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
         scale: float = 256) -> DataFrame:
    """Rank hard negatives for each anchor and positive.

    ``rows`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` is a condition on ``vec_id``. An anchor's positives
    are the first ``positives`` other rows of its label. For each, returns the first ``negatives`` rows of other labels that
    score between ``low`` and ``high`` percent of the positive's score, as ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``. Higher scores come first, ties by id. Positives with a negative score have no
    negatives. Shorter vectors count as filled with zeros. ``rounded_rows`` says which rows take no part; an empty table or one
    without anchors gives no rows. Other columns are ignored.
    """
    tables = StoredTables(rows.sparkSession, "hard-negatives")
    known = tables.store(rounded_rows(rows, scale))
    size = known.agg(F.count("*").alias("rows"), F.count_if(is_anchor).alias("anchors")).first()
    deals = max(math.ceil(size.anchors / TREE_ANCHORS), 1)
    groups = math.ceil(deals / TREES_TOGETHER)
    shares = max(math.ceil(size.rows / SHARE_ROWS), 2 * rows.sparkSession.sparkContext.defaultParallelism)
    trees = tables.store(anchor_trees(known.filter(is_anchor), deals))

    def window(bottom: Column, top: Column) -> Column:
        return F.struct(bottom.cast("long").alias("bottom"), top.cast("long").alias("top"))

    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    everything = trees.withColumn("windows", F.array(window(F.lit(-ANY_SCORE), F.lit(ANY_SCORE))))
    best = first_rows(everything, known, groups, shares, True, positives)
    best = tables.store(best.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= positives).select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))

    bounds = window(F.expr(f"(positive_score * {low} + 99) div 100"), F.expr(f"positive_score * {high} div 100"))
    windows = best.filter("positive_score >= 0").groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(bounds).alias("windows"))
    near = first_rows(trees.join(windows, "vec_id"), known, groups, shares, False, negatives)
    ranked = near.join(best, "anchor_id").filter(
        (F.col("score") * 100 >= F.col("positive_score") * low) & (F.col("score") * 100 <= F.col("positive_score") * high))
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id"))
    return ranked.withColumn("rank", rank).filter(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
