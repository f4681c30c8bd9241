"""K-Means for several numbers of clusters and seeds at once, with no empty clusters.

Every pass over the users serves all fits that still move: each task adds up
its users for each fit and cluster and returns only those sums, a few kilobytes
whatever the number of users.  A fit that lacks a cluster, or has an empty one, gets a new centre at the vector
farthest from its own centre, so there are ``k`` clusters whenever there are
``k`` different vectors.

Users are first dealt out by id and sorted, and the tasks' sums are added in
order: the same users give the same clusters in whatever order they arrive.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkfit.functions.stored import StoredTables

USERS_PER_PARTITION = 100_000
# Starting centres are chosen among this many users, drawn by a hash of their ids.
START_USERS = 10_000
STANDSTILL = 1e-9


@dataclass(frozen=True)
class Clusters:
    """Centres of one fit, a row for each cluster, and the sum of squared distances to them."""

    centres: np.ndarray
    cost: float


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """One row for each point, one column for each centre."""
    return ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)


def starting_centres(users: np.ndarray, k: int, seed: int) -> np.ndarray:
    """Up to ``k`` different vectors, far ones likelier (k-means++, Arthur and Vassilvitskii 2007)."""
    rng = np.random.default_rng(seed)
    centres = users[[rng.integers(len(users))]]
    while len(centres) < k:
        nearest = squared_distances(users, centres).min(axis=1)
        if not nearest.any():
            break
        centres = np.vstack((centres, users[rng.choice(len(users), p=nearest / nearest.sum())]))
    return centres


@dataclass
class Sums:
    """What some users add to each cluster of one fit, and the one of them farthest from its centre."""

    users: np.ndarray
    vectors: np.ndarray
    cost: float
    distance: float
    farthest: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray, centres: np.ndarray) -> Sums:
        apart = squared_distances(points, centres)
        nearest = apart.argmin(axis=1)
        apart = apart[np.arange(len(points)), nearest]
        vectors = np.stack([np.bincount(nearest, column, len(centres)) for column in points.T], axis=1)
        return cls(np.bincount(nearest, minlength=len(centres)), vectors, apart.sum(), apart.max(), points[apart.argmax()])

    def __add__(self, other: Sums) -> Sums:
        far = self if self.distance >= other.distance else other
        return Sums(self.users + other.users, self.vectors + other.vectors, self.cost + other.cost, far.distance, far.farthest)

    def centres(self, k: int) -> np.ndarray:
        """The means of all clusters with users, and one new centre if some are missing."""
        filled = self.users > 0
        means = self.vectors[filled] / self.users[filled, None]
        return np.vstack((means, self.farthest)) if len(means) < k and self.distance > 0 else means


def _pass_over(users: DataFrame, cols: list[str], fits: list[np.ndarray]) -> list[Sums]:
    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                points = np.stack([batch.column(c).to_numpy() for c in cols], axis=1)
                sums = [Sums.of(points, centres) for centres in fits]
                total = sums if total is None else [a + b for a, b in zip(total, sums)]
        if total:
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(total)])], ["sums"])

    parts = (pickle.loads(row.sums) for row in users.mapInArrow(add_up, "sums binary").collect())
    return reduce(lambda left, right: [a + b for a, b in zip(left, right)], parts)


def fit(matrix: DataFrame, cols: list[str], wanted: list[tuple[int, int]]) -> dict[tuple[int, int], Clusters]:
    """Clusters for each (k, seed) of ``wanted``, from rows with a unique ``user_id`` and numbers in ``cols``.

    With fewer than ``k`` different vectors there is a cluster for each; without users there are no clusters.
    """
    parts = -(-matrix.count() // USERS_PER_PARTITION) or 1
    numbers = [F.col(c).cast("double").alias(c) for c in cols]
    users = StoredTables(matrix.sparkSession, "kmeans").store(matrix.select("user_id", *numbers).repartition(
        parts, "user_id").sortWithinPartitions("user_id"))
    start = users.orderBy(F.xxhash64("user_id"), "user_id").limit(START_USERS).select(*cols).toPandas().to_numpy(float)
    if not len(start):
        return {key: Clusters(np.empty((0, len(cols))), 0.0) for key in wanted}
    points = users.select(*cols)
    moving, done = {key: starting_centres(start, *key) for key in wanted}, {}
    while moving:
        for (key, centres), sums in zip(list(moving.items()), _pass_over(points, cols, list(moving.values()))):
            moving[key] = moved = sums.centres(key[0])
            if sums.users.all() and moved.shape == centres.shape and np.abs(moved - centres).max() <= STANDSTILL:
                done[key] = Clusters(moving.pop(key), float(sums.cost))
    return {key: done[key] for key in wanted}


def nearest_clusters(matrix: DataFrame, cols: list[str], fits: dict[str, Clusters]) -> DataFrame:
    """``user_id`` and the number of its nearest centre in each of ``fits``, a column each."""
    def name(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points = batch[cols].to_numpy(float)
            yield batch[["user_id"]].assign(**{column: squared_distances(points, clusters.centres).argmin(axis=1)
                                               for column, clusters in fits.items()})

    return matrix.select("user_id", *cols).mapInPandas(name, ", ".join(["user_id long", *(f"{c} int" for c in fits)]))
