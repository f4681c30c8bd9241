"""Customer reports, K-Means and feature statistics on hand-worked rows."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from perkfit.operators import clustering, customers, reports


def at(day: int, hour: int = 12) -> datetime:
    return datetime(2023, 1, 1, hour) + timedelta(days=day)


def test_visit_gaps_count_days_and_ignore_copies(spark):
    rows = [("a", 1, at(0, 23)), ("a", 1, at(0, 23)), ("b", 1, at(1, 0)), ("c", 1, at(1, 9)), ("d", 2, at(5)),
            ("e", 2, at(6)), ("f", 3, at(0)), ("g", None, at(0))]
    found = customers.visit_gaps(spark.createDataFrame(rows, "session_id string, user_id long, session_start timestamp"))
    assert sorted(map(tuple, found.collect())) == [(0, 1, 1, pytest.approx(1 / 3)), (1, 2, 2, 1.0)]


def test_customer_value_after_discounts_and_cancellations(spark):
    sessions = spark.createDataFrame(
        [(1, "t1", True, 0.5, False, 0.9, False), (1, "t1", True, 0.2, None, None, None), (1, "t2", False, None, False, None, False),
         (1, "t2", False, None, False, None, True), (2, "t3", False, 0.5, True, None, False), (3, "gone", True, 0.1, True, 0.1, False),
         (None, "t3", None, None, None, None, None)],
        "user_id long, trip_id string, flight_discount boolean, flight_discount_amount double, hotel_discount boolean, "
        "hotel_discount_amount double, cancellation boolean")
    flights = spark.createDataFrame([("t1", 100.0), ("t1", 80.0), ("t2", 50.0), ("t3", -5.0)], "trip_id string, base_fare_usd double")
    stay = "trip_id string, nights int, rooms int, hotel_per_room_usd double, check_in_time timestamp, check_out_time timestamp"
    hotels = spark.createDataFrame([("t1", 0, 2, 10.0, at(0, 23), at(2, 1)), ("t3", 3, 1, 7.0, None, None), ("t3", -1, 1, 9.0, None, at(3))], stay)
    found = {r.user_id: tuple(r)[1:] for r in customers.customer_value(sessions, flights, hotels).collect()}
    assert found == {1: (2, 1, 50.0, 40.0, 90.0), 2: (1, 0, 0.0, 21.0, 21.0)}


def test_perk_uplift_against_all_of_control(spark):
    campaign = spark.createDataFrame(
        [(1, "treatment", True, 10.0), (1, "treatment", True, 10.0), (2, "treatment", None, None), (3, "control", False, 4.0),
         (4, "control", True, None), (5, "treatment", False, 6.0)], "user_id long, arm string, perk_signed_up boolean, revenue_usd double")
    perks = spark.createDataFrame([(1, " Meal "), (1, "meal"), (1, "bag"), (2, "meal"), (3, "bag"), (5, " "), (5, None)], "user_id long, perk string")
    found = {r.perk: tuple(r)[1:] for r in customers.perk_uplift(campaign, perks).collect()}
    assert found == {"meal": (2, 1.0, 0.5, 0.5, 5.0, 2.0, 3.0), "bag": (1, 1.0, 0.5, 0.5, 10.0, 2.0, 8.0),
                     "unrecorded": (1, 0.0, 0.5, -0.5, 6.0, 2.0, 4.0)}


def test_kmeans_does_not_depend_on_the_order_of_rows(spark):
    matrix = spark.range(400).select(F.col("id").alias("user_id"), F.rand(3).alias("a"), F.rand(4).alias("b")).cache()
    matrix.count()
    runs = [{tuple(r) for r in clustering.kmeans_segments(matrix.orderBy(F.hash(F.lit(seed), "user_id")).repartition(seed), 5, cols=("a", "b")).collect()}
            for seed in (1, 7)]
    assert runs[0] == runs[1] and {cluster for _, cluster in runs[0]} == set(range(5))


def test_agreement_of_identical_and_single_user_partitions(spark):
    for rows in ([(1, "x", 0)], [(1, "x", 0), (2, "x", 0)], [(1, "x", 0), (2, "y", 1)]):
        both = spark.createDataFrame(rows, "user_id long, a string, b int")
        assert clustering.ari_between(both, both, "a", "b") == 1.0


def test_constant_features_have_no_correlation(spark):
    rows = [(1, 2.0, 0.5), (2, 2.0, 0.7), (3, 2.0, None)]
    features = spark.createDataFrame(rows, "user_id long, same double, rate double")
    assert reports.feature_correlations(features, ("same", "rate")).first().correlation is None
    other = spark.createDataFrame([(1, 1.0, 2.0), (2, 2.0, 4.0), (3, 5.0, None)], "user_id long, x double, y double")
    assert reports.feature_correlations(other, ("x", "y")).first().correlation == pytest.approx(1)
    coverage = reports.feature_coverage(features.limit(0), ("same", "rate")).collect()
    assert sorted(map(tuple, coverage)) == [("rate", 0, None, 0), ("same", 0, None, 0)]


def test_kmeans_fills_missing_clusters(spark):
    """Nearly all users share one vector; the others must still get clusters of their own."""
    rare = {3000: 0.5, 3001: 1.0, 3002: 8.0, 3003: 40.0}
    for values in (rare, {u: v * 1000 for u, v in rare.items()}):
        matrix = spark.createDataFrame([(u, values.get(u, 0.0)) for u in [*range(2000), *values]], "user_id long, x double")
        found = dict(map(tuple, clustering.kmeans_segments(matrix, 5, cols=("x",)).collect()))
        assert sorted(set(found.values())) == [0, 1, 2, 3, 4] and len({found[u] for u in values}) == 4
    two = matrix.filter("user_id < 5 OR user_id = 3000")
    assert clustering.kmeans_segments(two, 5, cols=("x",)).select("cluster").distinct().count() == 2
    assert clustering.kmeans_segments(two.limit(0), 5, cols=("x",)).count() == 0
