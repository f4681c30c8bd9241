"""Properties checked against brute-force versions on generated inputs."""

from __future__ import annotations

import numpy as np
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from perkfit.config import PERK_KEYS
from perkfit.operators import campaign, perks, ranking
from perkfit.operators.dbscan import BOX_VECTORS, Leaves, boxes_of, core_points, dbscan, links_of_box, principal_axes, split_space

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

values = st.lists(st.one_of(st.none(), st.integers(0, 6).map(lambda v: v / 4)), min_size=1, max_size=40)


@SETTINGS
@given(a=values, b=values)
def test_exact_ranks_equal_pandas_average_ranks(spark, a, b):
    n = min(len(a), len(b))
    rows = [(i, a[i], b[i]) for i in range(n)]
    df = spark.createDataFrame(rows, "user_id long, a double, b double")
    got = {(r["user_id"], r["feature_name"]): r["pct_rank"]
           for r in ranking.percentile_ranks(df, ("a", "b")).collect()}
    pdf = pd.DataFrame(rows, columns=["user_id", "a", "b"])
    for col in ("a", "b"):
        present = pdf[pdf[col].notna()]
        want = present[col].rank(method="average", pct=True)
        for uid, pct in zip(present["user_id"], want):
            assert abs(got[(uid, col)] - pct) < 1e-12
        assert not any(k[1] == col and k[0] not in set(present["user_id"]) for k in got)


@SETTINGS
@given(a=st.lists(st.integers(0, 1000).map(lambda v: v / 1000), min_size=5, max_size=400))
def test_approximate_ranks_within_one_hundredth(spark, a):
    rows = [(i, v) for i, v in enumerate(a)]
    df = spark.createDataFrame(rows, "user_id long, a double")
    exact = {r["user_id"]: r["pct_rank"] for r in ranking.percentile_ranks(df, ("a",)).collect()}
    approx = {r["user_id"]: r["pct_rank"] for r in ranking.approx_percentile_ranks(df, ("a",)).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(exact[k] - approx[k]) <= 0.01 and 0 < approx[k] <= 1 for k in exact)
    by_value = {}
    for uid, v in rows:
        by_value.setdefault(v, set()).add(approx[uid])
    assert all(len(s) == 1 for s in by_value.values())


def _feature_frame(spark, rng, n):
    cols = ["overall_booking_rate", "flight_booking_rate", "hotel_booking_rate", "cancellation_rate",
            "hotel_attach_rate", "flight_discount_booking_rate", "hotel_discount_booking_rate",
            "avg_checked_bags", "avg_nights", "unique_destinations_count"]
    data = np.round(rng.random((n, len(cols))) * 3, 1)
    mask = rng.random((n, len(cols))) < 0.15
    rows = [(i, *[None if mask[i, j] else float(data[i, j]) for j in range(len(cols))]) for i in range(n)]
    return spark.createDataFrame(rows, "user_id long, " + ", ".join(f"{c} double" for c in cols))


def test_every_user_gets_one_segment_at_the_top_score(spark):
    df = _feature_frame(spark, np.random.default_rng(3), 120)
    out = perks.user_perk_assignment(df).collect()
    assert len(out) == 120 and len({r["user_id"] for r in out}) == 120
    for r in out:
        scores = {k: r[f"score_{k}"] for k in PERK_KEYS}
        assert all(0 <= s <= 1 for s in scores.values())
        assert scores[r["rule_based_segment"]] == max(scores.values())


def test_higher_rank_never_lowers_a_score(spark):
    df = _feature_frame(spark, np.random.default_rng(5), 80)
    scores = {r["user_id"]: r for r in perks.perk_scores(df).collect()}
    feats = {r["user_id"]: r for r in df.collect()}
    for perk in perks.PERKS:
        used = [f for f, _ in perk.weights]
        for u in feats:
            for v in feats:
                dominates = all(
                    (feats[u][f] or 0) >= (feats[v][f] or 0) if w > 0 else (feats[u][f] or 0) <= (feats[v][f] or 0)
                    for f, w in perk.weights) and all(
                    (feats[u][f] is None) <= (feats[v][f] is None) for f in used)
                if dominates:
                    assert scores[u][f"score_{perk.key}"] >= scores[v][f"score_{perk.key}"] - 1e-12


def test_arm_split_is_balanced_and_repeatable(spark):
    rows = [(i, ["a", "b", "c"][i % 3 if i < 200 else 0]) for i in range(301)]
    df = spark.createDataFrame(rows, "user_id long, rule_based_segment string")
    first = {r["user_id"]: r["arm"] for r in campaign.arm_split(df, seed=9).collect()}
    again = {r["user_id"]: r["arm"] for r in campaign.arm_split(df.repartition(7), seed=9).collect()}
    other = {r["user_id"]: r["arm"] for r in campaign.arm_split(df, seed=10).collect()}
    assert first == again and first != other
    for seg in "abc":
        arms = [first[u] for u, s in rows if s == seg]
        assert abs(arms.count("treatment") - arms.count("control")) <= 1


def _brute_dbscan(ids, x, eps, m):
    dist = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    nb = dist <= eps
    core = nb.sum(1) >= m
    label = {}
    for i in np.argsort(ids):
        if core[i] and i not in label:
            stack, members = [i], set()
            while stack:
                j = stack.pop()
                if j in members:
                    continue
                members.add(j)
                stack.extend(int(k) for k in np.where(nb[j] & core)[0] if k not in members)
            name = min(ids[j] for j in members)
            label.update({j: name for j in members})
    out = {}
    for i in range(len(ids)):
        if core[i]:
            out[ids[i]] = (label[i], True)
        else:
            near = [label[int(k)] for k in np.where(nb[i] & core)[0]]
            out[ids[i]] = (min(near) if near else -1, False)
    return out


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(seed=st.integers(0, 10_000), dims=st.sampled_from([2, 3, 10]))
def test_dbscan_equals_brute_force(spark, seed, dims):
    rng = np.random.default_rng(seed)
    centers = rng.normal(0, 2, size=(3, dims))
    x = np.round(np.vstack([centers[rng.integers(0, 3)] + rng.normal(0, 0.3, size=dims) for _ in range(90)]), 2)
    x[:10] = x[10]
    ids = [int(v) for v in rng.permutation(5000)[:90] + 1]
    cols = [f"c{j}" for j in range(dims)]
    df = spark.createDataFrame([(i, *map(float, row)) for i, row in zip(ids, x)], ["uid", *cols])
    got = {r["uid"]: (r["cluster"], r["is_core"]) for r in dbscan(df, "uid", cols, 0.5, 5, box_vectors=10).collect()}
    assert got == _brute_dbscan(ids, x, 0.5, 5)


@SETTINGS
@given(a=st.lists(st.integers(-500, 500), min_size=1, max_size=300), buckets=st.sampled_from([1, 3, 16]))
def test_two_level_histogram_counts_users_below_each_value(spark, a, buckets):
    from perkfit.operators.stats import value_histogram
    df = spark.createDataFrame([("f", float(v)) for v in a], "feature_name string, feature_value double")
    got = {r["feature_value"]: (r["below"], r["ties"], r["n"]) for r in value_histogram(df, buckets).collect()}
    for v in set(a):
        assert got[float(v)] == (sum(x < v for x in a), a.count(v), len(a))


def test_dbscan_in_many_boxes_equals_one(spark):
    rng = np.random.default_rng(11)
    x = np.round(np.vstack([np.zeros((60, 3)), rng.normal(0, 0.4, size=(60, 3))]), 2)
    ids = list(range(1, 121))
    df = spark.createDataFrame([(i, *map(float, row)) for i, row in zip(ids, x)], ["uid", "a", "b", "c"])
    plain = sorted(tuple(r) for r in dbscan(df, "uid", ["a", "b", "c"], 0.5, 5).collect())
    boxed = sorted(tuple(r) for r in dbscan(df, "uid", ["a", "b", "c"], 0.5, 5, box_vectors=4).collect())
    assert plain == boxed
    assert {(c, core) for u, c, core in plain if u <= 60} == {(1, True)}


def test_crowded_box_compares_near_points_only():
    """Ten clumps, each narrower than the distance that counts, and as many lone points, in one box."""
    rng = np.random.default_rng(5)
    clumps = rng.uniform(-3, 3, size=(10, 10))[rng.integers(0, 10, 4000)] + rng.normal(0, 0.05, size=(4000, 10))
    points = np.vstack([clumps, rng.uniform(-3, 3, size=(400, 10))])
    every = np.arange(len(points))
    core = core_points(points, np.ones(len(points), int), every, 0.5, 5)
    assert core[:4000].all() and not core[4000:].any()
    vector, first, border = links_of_box(points[core], np.ones(4000, bool), points[~core], 0.5)
    assert len(vector) == 4000 and len(set(first)) == 10 and border.shape == (2, 0)
    leaves = Leaves(points)
    compared = sum(len(rows) * len(at) for rows in leaves for at in leaves.around(points[rows], 0.5))
    assert compared < len(points) ** 2 / 4


def test_boxes_stay_small_where_most_vectors_lack_each_feature():
    """Six in ten vectors have the lowest value of each feature, so no feature alone can halve them."""
    points = np.maximum(np.random.default_rng(6).normal(-0.25, 1, size=(8000, 10)), 0) * 2
    turned = points @ principal_axes(points)
    row, box, own = boxes_of(turned, split_space(turned, len(points), 0.5, 500), 0.5)
    assert sorted(row[own]) == list(range(len(points)))
    assert np.bincount(box[own]).max() <= 500


def test_few_copies_of_vectors_in_ten_dimensions():
    points = np.random.default_rng(5).normal(size=(200_000, 10))
    row, _, own = boxes_of(points, split_space(points[:50_000], len(points), 0.5, BOX_VECTORS), 0.5)
    assert own.sum() == len(points) and len(row) < 4 * len(points)


def test_equal_inputs_give_equal_perk_scores(spark):
    df = _feature_frame(spark, np.random.default_rng(8), 60)
    twin = df.filter("user_id = 0").drop("user_id").first().asDict()
    twin["user_id"] = 1000
    twin["avg_checked_bags"] = 9.9  # differs only in a feature the discount perk does not use
    both = df.unionByName(spark.createDataFrame([twin], df.schema))
    scores = {r["user_id"]: r for r in perks.perk_scores(both).collect()}
    assert scores[0]["score_exclusive_discounts"] == scores[1000]["score_exclusive_discounts"]
    assert scores[0]["score_free_checked_bag"] < scores[1000]["score_free_checked_bag"]
