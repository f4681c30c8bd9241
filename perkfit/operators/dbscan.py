"""Exact DBSCAN (Ester et al., KDD 1996) on Spark.

A core point has at least ``min_points`` points, itself included, within
``eps`` (Euclidean).  Core points within ``eps`` of each other belong to one
cluster, named by its smallest id.  Another point within ``eps`` of a core
point takes the smallest such name; any other point is noise (-1).

Equal points are one weighted vector.  Space is split into boxes of about as
many vectors each, and every vector is copied to all boxes within ``eps`` of
it, so the neighbours of a box's own vectors are all in the box and distances
are computed nowhere else.  Within a box, vectors near each other lie together
in leaves, and a leaf is compared only with what may lie within ``eps`` of it:
for core points until ``min_points`` are found, for links only with vectors
that are not in the same cluster yet.  Each box names its clusters by their first
vector.  Clusters of two boxes that have a vector in common are one, so the whole
clusters are the connected components of a graph of names, which is small.

Boxes and leaves are cut along principal axes.  Features that rise and fall
together then take one cut, not one each, and a value that very many vectors have
in one feature stops no cut.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkfit.functions.stored import StoredTables
from perkfit.operators.components import connected_components

NOISE = -1
# What a box reports: one of its own core vectors, a copy of another box's, or a vector that is near a core vector only.
OWN, COPY, BORDER = range(3)
# Vectors in a box. Box borders come from a sample of SAMPLE vectors; they change the work in a box, not the result.
# In many dimensions, most of what a small box holds are copies of other boxes' vectors.
BOX_VECTORS = 20_000
SAMPLE = 50_000
# Points that are looked at together, and leaves that they are compared with at once.
LEAF_POINTS = 64
LEAVES_AT_ONCE = 256


@dataclass
class Split:
    """A cut of space at ``value`` in dimension ``dim``; ``low`` and ``high`` are further cuts or box numbers."""

    dim: int
    value: float
    low: Split | int
    high: Split | int


def principal_axes(points: np.ndarray) -> np.ndarray:
    """Directions, as columns, in which ``points`` spread on their own: distances stay the same, and cuts part more of them."""
    if len(points) < 2 or not np.isfinite(points).all():
        return np.eye(points.shape[1])
    return np.linalg.eigh(np.atleast_2d(np.cov(points.T)))[1]


def reach_along(points: np.ndarray, eps: float) -> float:
    """``eps`` with room for the rounding of ``points`` turned to other axes."""
    return eps * (1 + 1e-9) + 1e-13 * np.abs(points).max(initial=0) * points.shape[1]


def split_space(sample: np.ndarray, total: int, eps: float, box_vectors: int) -> Split | int:
    """Cuts at medians until boxes hold ``box_vectors`` of ``total`` vectors, or are too narrow to be worth a cut."""
    boxes = iter(range(1 << 62))

    def cut(part: np.ndarray) -> Split | int:
        if len(part) * total <= box_vectors * len(sample) or len(part) < 8:
            return next(boxes)
        low, middle, high = np.quantile(part, [0.05, 0.5, 0.95], axis=0)
        dim = int(np.argmax(high - low))
        under = part[:, dim] < middle[dim]
        if high[dim] - low[dim] <= 2 * eps or not under.any():
            return next(boxes)
        return Split(dim, float(middle[dim]), cut(part[under]), cut(part[~under]))

    return cut(sample)


def boxes_of(points: np.ndarray, tree: Split | int, eps: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, box, and whether it is the row's own box, for each box within ``eps`` of each point."""
    eps = reach_along(points, eps)
    found, todo = [], [(tree, np.arange(len(points)), np.ones(len(points), bool))]
    while todo:
        node, rows, own = todo.pop()
        if isinstance(node, int):
            found.append((rows, np.full(len(rows), node), own))
            continue
        x = points[rows, node.dim]
        for side, near, inside in ((node.low, x < node.value + eps, x < node.value), (node.high, x >= node.value - eps, x >= node.value)):
            todo.append((side, rows[near], own[near] & inside[near]))
    return tuple(np.concatenate(x) for x in zip(*found))


def within(some: np.ndarray, others: np.ndarray, eps: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a row of ``some`` and a row of ``others`` that lie within ``eps`` of each other."""
    # Close to the middle of ``some``, lengths are short and the product of matrices is exact enough to sort out nearly all.
    middle = some.mean(axis=0)
    a, b = some - middle, others - middle
    lengths, reach = np.einsum("ij,ij->i", a, a), np.einsum("ij,ij->i", b, b)
    squares = np.column_stack((-2 * a, lengths, np.ones(len(a)))) @ np.column_stack((b, np.ones(len(b)), reach)).T
    rounding = 1e-12 * (lengths.max() + reach.max(initial=0) + eps * (eps + np.abs(middle).max()))
    row, column = np.divmod(np.flatnonzero(squares <= eps * eps + rounding), max(len(b), 1))
    unsure = squares[row, column] >= eps * eps - rounding
    exact = np.zeros(np.count_nonzero(unsure))
    for x, y in zip(some[row[unsure]].T, others[column[unsure]].T):
        exact += (x - y) ** 2
    near = ~unsure
    near[unsure] = exact <= eps * eps
    return row[near], column[near]


class Leaves:
    """Points dealt to leaves of up to ``LEAF_POINTS`` near each other, by cuts at the middle of the widest principal axis."""

    def __init__(self, points: np.ndarray):
        self.axes = principal_axes(points)
        turned = points @ self.axes
        self.order, starts, todo = np.arange(len(points)), [], [(0, len(points))] if len(points) else []
        while todo:
            start, end = todo.pop()
            if end - start <= LEAF_POINTS:
                starts.append(start)
                continue
            part, middle = turned[self.order[start:end]], (end - start) // 2
            widest = int(np.argmax(part.max(axis=0) - part.min(axis=0)))
            self.order[start:end] = self.order[start:end][np.argpartition(part[:, widest], middle)]
            todo += [(start + middle, end), (start, start + middle)]
        self.starts, self.ends = np.array(starts, int), np.array([*starts[1:], len(points)][:len(starts)], int)
        self.points = points[self.order]
        turned = turned[self.order]
        self.columns = np.ascontiguousarray(turned.T[::-1])  # the widest first
        self.low, self.high = (bound.reduceat(turned, self.starts) if starts else turned for bound in (np.minimum, np.maximum))

    def __iter__(self) -> Iterator[np.ndarray]:
        """The points' indices, leaf by leaf."""
        return (self.order[start:end] for start, end in zip(self.starts, self.ends))

    def around(self, some: np.ndarray, eps: float, wanted: Callable[[np.ndarray], np.ndarray] | None = None) -> Iterator[np.ndarray]:
        """Places in ``order`` of all points that may lie within ``eps`` of one of ``some``, near leaves first, in growing parts.

        ``wanted`` tells of a part's leaves which ones are still of interest.
        """
        turned, reach = some @ self.axes, reach_along(some, eps)
        low, high = turned.min(axis=0), turned.max(axis=0)
        gaps = (np.maximum(0, np.maximum(self.low - high, low - self.high)) ** 2).sum(axis=1)
        near = np.flatnonzero(gaps <= reach * reach)
        apart = ((self.low[near] + self.high[near] - low - high) ** 2).sum(axis=1)
        near = near[np.argsort(apart, kind="stable")]
        start, size = 0, 1
        while start < len(near):
            leaves = near[start:start + size]
            start, size = start + size, min(4 * size, LEAVES_AT_ONCE)
            if wanted is not None:
                leaves = leaves[wanted(leaves)]
                if not len(leaves):
                    continue
            sizes = self.ends[leaves] - self.starts[leaves]
            ends = np.cumsum(sizes)
            at = np.repeat(self.starts[leaves] - ends + sizes, sizes) + np.arange(ends[-1])
            for column, least, most in zip(self.columns, (low - reach)[::-1], (high + reach)[::-1]):
                x = column[at]
                at = at[(x >= least) & (x <= most)]
            yield at


def core_points(points: np.ndarray, weight: np.ndarray, own: np.ndarray, eps: float, min_points: int) -> np.ndarray:
    """Whether each point of ``own`` has at least ``min_points`` within ``eps``."""
    leaves, found = Leaves(points), np.zeros(len(points))
    weight = weight[leaves.order].astype(float)
    mine = np.zeros(len(points), bool)
    mine[own] = True
    for rows in leaves:
        rows = rows[mine[rows]]
        if not len(rows):
            continue
        for at in leaves.around(points[rows], eps):
            row, column = within(points[rows], leaves.points[at], eps)
            found[rows] += np.bincount(row, weight[at[column]], len(rows))
            rows = rows[found[rows] < min_points]
            if not len(rows):
                break
    return found[own] >= min_points


def _roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    roots = parent[nodes]
    while (parent[roots] != roots).any():
        roots = parent[roots]
    parent[nodes] = roots
    return roots


def _clusters_of_leaf(points: np.ndarray, eps: float) -> np.ndarray:
    """For each of a few points, the first one that it is connected with."""
    row, column = within(points, points, eps)
    near = np.eye(len(points), dtype=bool)
    near[row, column] = near[column, row] = True
    label, before = np.arange(len(points)), None
    while before is None or (label != before).any():
        before = label
        label = np.where(near, label, len(points)).min(axis=1)
    return label


def local_clusters(points: np.ndarray, own: np.ndarray, leaves: Leaves, eps: float) -> np.ndarray:
    """Smallest index of the points connected with each point, by links within a leaf or with an end in ``own`` (a mask)."""
    parent = np.arange(len(points))
    # Most leaves of a crowded place are in one cluster as a whole, and so need no look at their points.
    whole, first = np.zeros(len(leaves.starts), bool), leaves.order[leaves.starts]
    for leaf, rows in enumerate(leaves):
        rows = np.sort(rows)
        label = _clusters_of_leaf(points[rows], eps)
        parent[rows], whole[leaf] = rows[label], not label.any()
    for rows in leaves:
        rows = rows[own[rows]]
        if not len(rows):
            continue

        def apart_from_rows(near: np.ndarray) -> np.ndarray:
            here = _roots(parent, rows)
            return ~whole[near] | (_roots(parent, first[near]) != here[0]) | (here.min() != here.max())

        for at in leaves.around(points[rows], eps, apart_from_rows):
            here, there = _roots(parent, rows), _roots(parent, leaves.order[at])
            if here.min() == here.max():  # most points around are in the same cluster already
                at, there = at[there != here[0]], there[there != here[0]]
            row, column = within(points[rows], leaves.points[at], eps)
            apart = here[row] != there[column]
            for a, b in np.unique(np.stack((here[row[apart]], there[column[apart]])), axis=1).T.tolist():
                a, b = sorted(_roots(parent, np.array([a, b])).tolist())
                parent[b] = a
    return _roots(parent, np.arange(len(parent)))


def links_of_box(cores: np.ndarray, own: np.ndarray, rest: np.ndarray, eps: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Core points with the first one that each is connected with, and pairs of a point of ``rest`` and such a first one near it."""
    leaves = Leaves(cores)
    label = local_clusters(cores, own, leaves, eps)
    borders = [np.empty((2, 0), int)]
    for rows in Leaves(rest):
        for at in leaves.around(rest[rows], eps):
            row, column = within(rest[rows], leaves.points[at], eps)
            borders.append(np.unique(np.stack((rows[row], label[leaves.order[at[column]]])), axis=1))
    border = np.unique(np.concatenate(borders, axis=1), axis=1)
    # A copy from another box that is connected with nothing here is reported there.
    told = own | (label != np.arange(len(label)))
    told[label[told]] = told[border[1]] = True
    told = np.flatnonzero(told)
    return told, label[told], border


def dbscan(points: DataFrame, id_col: str, cols: list[str], eps: float, min_points: int,
           box_vectors: int = BOX_VECTORS) -> DataFrame:
    """``<id_col>, cluster, is_core`` for every row of ``points`` (ids must be unique longs, ``cols`` without NULL)."""
    tables = StoredTables(points.sparkSession, "dbscan")
    xs = [f"x{i}" for i in range(len(cols))]
    named = points.select(F.col(id_col).cast("long").alias("id"), *(F.col(c).cast("double").alias(x) for c, x in zip(cols, xs)))
    vectors = tables.store(named.groupBy(*xs).agg(F.min("id").alias("vector"), F.count("*").alias("weight")))
    total = vectors.count()
    sample = vectors.orderBy(F.xxhash64("vector")).limit(SAMPLE).select(*xs).toPandas().to_numpy(float)
    axes = principal_axes(sample)
    tree = split_space(sample @ axes, total, eps, box_vectors) if total else 0

    def place(batches):
        for batch in batches:
            row, box, own = boxes_of(batch[xs].to_numpy(float) @ axes, tree, eps)
            yield batch.iloc[row].assign(box=box, own=own)

    coordinates = ", ".join(f"{x} double" for x in xs)
    placed = tables.store(vectors.mapInPandas(place, f"{coordinates}, vector long, weight long, box long, own boolean"))

    def count(box: pd.DataFrame) -> pd.DataFrame:
        own = np.flatnonzero(box.own)
        return pd.DataFrame({"vector": box.vector.to_numpy()[own],
                             "is_core": core_points(box[xs].to_numpy(), box.weight.to_numpy(), own, eps, min_points)})

    core = tables.store(placed.groupBy("box").applyInPandas(count, "vector long, is_core boolean"))

    def link(box: pd.DataFrame) -> pd.DataFrame:
        box = box.sort_values("vector")
        cores, rest = box[box.is_core], box[box.own & ~box.is_core]
        vector, other, border = links_of_box(cores[xs].to_numpy(), cores.own.to_numpy(), rest[xs].to_numpy(), eps)
        names, inside = cores.vector.to_numpy(), cores.own.to_numpy()[vector]
        return pd.DataFrame({"vector": np.concatenate((names[vector], rest.vector.to_numpy()[border[0]])),
                             "other": np.concatenate((names[other], names[border[1]])),
                             "kind": np.concatenate((np.where(inside, OWN, COPY), np.full(len(border[0]), BORDER)))})

    links = tables.store(placed.join(core, "vector").groupBy("box").applyInPandas(link, "vector long, other long, kind int"))
    # A core vector has a first one in its own box and one in each box that has a copy of it; these belong together.
    home = links.filter(F.col("kind") == OWN).select("vector", F.col("other").alias("home"))
    met = links.filter(F.col("kind") == COPY).join(home, "vector").select(F.col("home").alias("a"), F.col("other").alias("b"))
    clusters = connected_components(met.union(home.select("home", "home")).distinct(), "dbscan-clusters")
    labels = links.filter(F.col("kind") != COPY).join(clusters.withColumnRenamed("node", "other"), "other").groupBy("vector").agg(
        F.min("component").alias("component"))
    described = vectors.join(core, "vector").join(labels, "vector", "left").select(
        *xs, F.coalesce("component", F.lit(NOISE)).cast("long").alias("cluster"), "is_core")
    return named.join(described, xs).select(F.col("id").alias(id_col), "cluster", "is_core")
