"""Jobs whose output is approximate, random or model-based, checked against brute force and their laws."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pytest

from perkfit.config import PROFILE_FEATURES
from perkfit.operators import clustering
from perkfit.plans import jobs
from perkfit.plans.stages import Stages
from tests.compare import data_dir


@pytest.fixture(scope="module")
def base() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def stages(spark, base):
    return Stages.load(spark, base)


def test_destination_reach_is_within_its_error(spark, base, stages):
    got = {r["destination_airport"]: (r["trips"], r["travellers"])
           for r in jobs.approx_destination_reach(spark, base).collect()}
    exact = {}
    for r in stages.cleaned.filter("flight_booked and not cancellation and destination_airport is not null") \
            .select("destination_airport", "trip_id", "user_id").collect():
        trips, users = exact.setdefault(r["destination_airport"], (set(), set()))
        if r["trip_id"] is not None:
            trips.add(r["trip_id"])
        users.add(r["user_id"])
    assert got.keys() == exact.keys()
    for key, (trips, users) in exact.items():
        assert got[key][0] == len(trips)
        allowed = 2 if len(users) < 40 else 0.05 * len(users)
        assert abs(got[key][1] - len(users)) <= allowed


def test_feature_quantiles_are_within_their_error(spark, base, stages):
    feats = stages.features_stored.toPandas()
    rows = jobs.approx_feature_quantiles(spark, base).collect()
    by_feature = {}
    for r in rows:
        by_feature.setdefault(r["feature_name"], []).append((r["p"], r["value"]))
    for name, pairs in by_feature.items():
        values = feats[name].dropna().astype(float).to_numpy()
        pairs.sort()
        assert [v for _, v in pairs] == sorted(v for _, v in pairs)
        for p, v in pairs:
            assert (values < v).mean() <= p + 0.01 and (values <= v).mean() >= p - 0.01


def test_significance_matches_a_direct_computation(spark, base, stages):
    got = {r["segment"]: r for r in jobs.campaign_significance(spark, base).collect()}
    campaign = stages.tables.campaign().distinct().toPandas()
    campaign = campaign[campaign["perk_signed_up"].notna()]
    t = campaign[campaign["arm"] == "treatment"]
    c = campaign[campaign["arm"] == "control"]
    p_t, p_c = t["perk_signed_up"].mean(), c["perk_signed_up"].mean()
    pooled = campaign["perk_signed_up"].mean()
    z = (p_t - p_c) / math.sqrt(pooled * (1 - pooled) * (1 / len(t) + 1 / len(c)))
    row = got["all"]
    assert (row["n_t"], row["n_c"]) == (len(t), len(c))
    assert row["z"] == pytest.approx(z, rel=1e-9)
    assert row["p_value"] == pytest.approx(math.erfc(abs(z) / math.sqrt(2)), rel=1e-9)


def _ari(a: list, b: list) -> float:
    pairs = list(combinations(range(len(a)), 2))
    same_a = np.array([a[i] == a[j] for i, j in pairs])
    same_b = np.array([b[i] == b[j] for i, j in pairs])
    n11 = (same_a & same_b).sum()
    expected = same_a.sum() * same_b.sum() / len(pairs)
    top = (same_a.sum() + same_b.sum()) / 2
    return (n11 - expected) / (top - expected)


def test_adjusted_rand_index_and_purity_match_pair_counting(spark):
    a = ["x", "x", "y", "y", "y", "z", "z", "x", "y", "z", "z", "x"]
    b = [1, 1, 2, 2, 1, 3, 3, 1, 2, -1, 3, 2]
    left = spark.createDataFrame(list(enumerate(a)), "user_id long, seg string")
    right = spark.createDataFrame(list(enumerate(b)), "user_id long, cluster long")
    rows = clustering.compare_labelings(left, right, "seg", "cluster").collect()
    assert rows[0]["ari"] == pytest.approx(_ari(a, b), rel=1e-12)
    for r in rows:
        members = [a[i] for i in range(len(b)) if b[i] == r["cluster"]]
        assert r["purity_of_cluster"] == max(members.count(s) for s in set(members)) / len(members)
    identical = clustering.compare_labelings(left, left.withColumnRenamed("seg", "cluster"), "seg", "cluster")
    assert identical.first()["ari"] == pytest.approx(1.0)


def test_kmeans_users_sit_at_their_nearest_centroid(spark, stages):
    matrix = stages.matrix
    clusters = clustering.kmeans_segments(matrix)
    joined = matrix.join(clusters, "user_id").toPandas()
    x = joined[list(PROFILE_FEATURES)].to_numpy()
    label = joined["cluster"].to_numpy()
    assert sorted(set(label)) == [0, 1, 2, 3, 4]
    centroids = np.array([x[label == k].mean(axis=0) for k in range(5)])
    dist = ((x[:, None, :] - centroids[None]) ** 2).sum(-1)
    assert (dist[np.arange(len(x)), label] <= dist.min(axis=1) + 1e-9).mean() >= 0.995
    by_vector = {}
    for row, k in zip(map(tuple, x), label):
        by_vector.setdefault(row, set()).add(k)
    assert all(len(s) == 1 for s in by_vector.values())


def test_cluster_profiles_match_pandas_means(spark, stages):
    clusters = clustering.kmeans_segments(stages.matrix).checkpoint(eager=True)
    got = {r["cluster"]: r for r in clustering.cluster_profiles(clusters, stages.features_stored).collect()}
    pdf = clusters.join(stages.features_stored, "user_id").toPandas()
    assert sum(r["users"] for r in got.values()) == stages.features_stored.count()
    for k, group in pdf.groupby("cluster"):
        for c in PROFILE_FEATURES:
            want = group[c].dropna().astype(float).mean()
            assert got[k][c] == pytest.approx(round(want + 1e-12, 2), abs=0.0051)


def test_stability_counts_users_in_both_cohorts(spark, base, stages):
    rows = jobs.assignment_stability(spark, base).collect()
    full = {r["user_id"] for r in stages.assignment.select("user_id").collect()}
    assert sum(r["users"] for r in rows) <= len(full)
    assert all(r["users"] > 0 for r in rows)


def test_model_selection_reports(spark, base):
    ks = jobs.kmeans_k_selection(spark, base).collect()
    assert [r["k"] for r in ks] == list(range(2, 11))
    assert all(-1 <= r["silhouette"] <= 1 and r["cost"] > 0 for r in ks)
    stability = jobs.cluster_stability(spark, base).collect()
    assert all(r["ari_vs_seed_42"] == pytest.approx(1.0) for r in stability if r["seed"] == 42)
    comparison = {r["method"]: r for r in jobs.clustering_comparison(spark, base).collect()}
    assert comparison["rule_based"]["ari_vs_rule_based"] == pytest.approx(1.0)
    assert comparison["rule_based"]["groups"] == 5 and comparison["rule_based"]["noise_users"] == 0
    assert len({r["users"] for r in comparison.values()}) == 1
