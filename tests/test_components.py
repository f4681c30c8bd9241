"""Connected components, and the clusters that DBSCAN builds on them."""

from __future__ import annotations

import numpy as np
import pandas as pd

from perkfit.operators.components import connected_components
from perkfit.operators.dbscan import dbscan


def test_components_of_a_long_chain_with_repeats_loops_and_null_ends(spark):
    links = [(i, i + 1) for i in range(300)] + [(500, 501), (501, 500), (502, 502), (None, 7)]
    edges = spark.createDataFrame(links, "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {**{i: 0 for i in range(301)}, 500: 500, 501: 500, 502: 502}
    assert connected_components(edges.limit(0)).count() == 0


def test_dbscan_follows_a_chain_of_a_thousand_points(spark):
    points = spark.range(1000).selectExpr("id AS uid", "id * 0.4D AS x", "0D AS y")
    found = dbscan(points, "uid", ["x", "y"], eps=0.5, min_points=3, box_vectors=50).collect()
    assert len(found) == 1000 and {r.cluster for r in found} == {1}
    assert {r.uid for r in found if not r.is_core} == {0, 999}


def test_dbscan_in_a_dense_spot(spark):
    """Twenty thousand different points within ``eps`` of each other, a near one, a bridge to another spot and a far one."""
    rng = np.random.default_rng(1)
    dense, other = rng.uniform(0, 0.3, (20_000, 2)), rng.uniform(0, 0.3, (50, 2)) + [1.0, 0]
    xy = np.vstack((dense, other, [[0.75, 0.15], [0.15, 0.75], [5.0, 5.0]]))
    points = spark.createDataFrame(pd.DataFrame({"uid": range(len(xy)), "x": xy[:, 0], "y": xy[:, 1]}))
    found = {r.uid: (r.cluster, r.is_core) for r in dbscan(points, "uid", ["x", "y"], eps=0.5, min_points=5).collect()}
    apart = np.sqrt(((xy[-3:, None] - xy[None]) ** 2).sum(axis=2))
    core = [bool((row <= 0.5).sum() >= 5) for row in apart]
    assert core == [True, True, False]
    assert {found[i] for i in range(len(xy) - 1)} == {(0, True)} and found[len(xy) - 1] == (-1, False)
