"""Single-operator edge cases, each worked out by hand."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from perkfit.config import PERK_KEYS
from perkfit.functions.columns import (
    completed_flight,
    duration_days,
    haversine_km,
    months_between_wallclock,
    round_half_up,
)
from perkfit.operators import cleaning, cohort, enrich, features, perks, ranking, reports
from perkfit.operators.dbscan import dbscan
from tests.builders import browsing, session_row, tables, ts


def test_repeated_flight_key_multiplies_rows_and_lifts_user_into_cohort(spark):
    s = [session_row(i, 7, "T9" if i == 0 else None, f"2023-02-0{i + 1} 10:00:00", fb=(i == 0))
         for i in range(7)]
    flight = ("T9", "A", "x", "X", 1, False, ts("2023-03-01 10:00:00"), None, 0, "air", 1.0, 1.0, 10.0)
    t = tables(spark, s, flights=[flight, flight])
    joined = enrich.enrich_sessions(t.sessions, t.users, t.flights, t.hotels)
    assert joined.count() == 8
    assert [r["user_id"] for r in cohort.active_users(cohort.after_cutoff(joined)).collect()] == [7]


def test_null_user_never_enters_cohort(spark):
    t = tables(spark, [session_row(i, None, None, f"2023-02-0{i + 1} 10:00:00") for i in range(8)])
    joined = enrich.enrich_sessions(t.sessions, t.users, t.flights, t.hotels)
    assert cohort.active_cohort(joined).count() == 0


def test_cutoff_is_exclusive_midnight(spark):
    t = tables(spark, [session_row(0, 1, None, "2023-01-04 00:00:00"),
                       session_row(1, 1, None, "2023-01-04 00:00:01")])
    joined = enrich.enrich_sessions(t.sessions, t.users, t.flights, t.hotels)
    assert [r["session_id"] for r in cohort.after_cutoff(joined).collect()] == ["1"]


def test_null_cancellation_is_neither_completed_nor_cancelled(spark):
    df = spark.createDataFrame([(True, None)], "flight_booked boolean, cancellation boolean")
    row = df.select(F.count_if(completed_flight()).alias("fl"), F.count_if("cancellation").alias("cx")).first()
    assert (row["fl"], row["cx"]) == (0, 0)


def test_haversine_cases(spark):
    df = spark.createDataFrame([(1.0, 2.0, 1.0, 2.0), (0.0, 0.0, 0.0, 180.0), (None, 0.0, 0.0, 1.0)],
                               "a double, b double, c double, d double")
    got = [r[0] for r in df.select(round_half_up(haversine_km("a", "b", "c", "d"), 2)).collect()]
    assert got == [0.0, 20015.09, None]


def test_duration_is_null_unless_return_is_later(spark):
    df = spark.createDataFrame([(ts("2023-01-01 10:00:00"), ts("2023-01-01 10:00:00")),
                                (ts("2023-01-02 10:00:00"), ts("2023-01-01 10:00:00")),
                                (ts("2023-01-01 10:00:00"), None),
                                (ts("2023-01-01 00:00:00"), ts("2023-01-02 12:00:00"))],
                               "d timestamp_ntz, r timestamp_ntz")
    out = df.select(duration_days("d", "r").alias("x"))
    assert str(out.schema["x"].dataType) == "DecimalType(28,7)"
    assert [r["x"] for r in out.collect()][:3] == [None, None, None]
    assert float(out.collect()[3]["x"]) == 1.5


def test_months_between_ignores_session_time_zone(spark):
    df = spark.createDataFrame([(ts("2023-03-12 05:00:00"), ts("2022-11-15 00:00:00")),
                                (ts("2023-03-15 12:00:00"), ts("2022-11-15 00:00:00")),
                                (ts("2023-02-28 00:00:00"), ts("2023-01-31 00:00:00"))],
                               "e timestamp_ntz, s timestamp_ntz")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = [r[0] for r in df.select(months_between_wallclock("e", "s")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == [round(4 + (-3 * 86400 + 5 * 3600) / 2678400, 8), 4.0, 1.0]


def test_rounding_is_half_up(spark):
    row = spark.range(1).select(round_half_up(F.lit(23.0) / 40, 2).alias("a"),
                                round_half_up(F.lit(2.675), 2).alias("b")).first()
    assert (row["a"], row["b"]) == (0.58, 2.68)


def test_departure_hour_mean_and_weekend_share(spark):
    # Departures at 23:00 (Fri 2023-02-10) and 01:00 (Sat), then Sun and a NULL time.
    s = [session_row(i, 5, f"T{i}", f"2023-02-0{i + 1} 10:00:00", fb=True) for i in range(4)]
    s += browsing(5, "2023-02-20", 4, 50)
    times = ["2023-02-10 23:00:00", "2023-02-11 01:00:00", "2023-02-12 09:00:00", None]
    flights = [(f"T{i}", "A", "x", "X", 1, False, ts(times[i]), None, 0, "air", 1.0, 1.0, 10.0) for i in range(4)]
    t = tables(spark, s, flights=flights)
    cleaned = cleaning.clean_sessions(cohort.active_cohort(enrich.enrich_sessions(
        t.sessions, t.users, t.flights, t.hotels)))
    row = features.user_features(cleaned).first()
    assert row["avg_departure_hour"] == round((23 + 1 + 9) / 3, 2)
    assert row["weekend_trip_share"] == 0.5


def test_tenure_zero_gives_null_monthly_rates(spark):
    # The user signed up on the reference instant's own date.
    s = browsing(4, "2023-03-01", 8, 10)
    users = [(4, None, "M", None, None, None, None, None, None, None, ts("2023-03-08 00:00:00").date())]
    t = tables(spark, s, users)
    cleaned = cleaning.clean_sessions(cohort.active_cohort(enrich.enrich_sessions(
        t.sessions, t.users, t.flights, t.hotels)))
    row = features.user_features(cleaned).first()
    assert row["customer_age_months"] == 0
    assert row["sessions_per_month"] is None


def test_percentile_ranks_average_ties(spark):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate([0, 0, 0, 1, 2])],
                               "user_id long, overall_booking_rate double")
    got = sorted((r["user_id"], r["pct_rank"]) for r in
                 ranking.percentile_ranks(df, ("overall_booking_rate",)).collect())
    assert [p for _, p in got] == [0.4, 0.4, 0.4, 0.8, 1.0]


def test_ranks_through_a_shuffle_match_broadcast_ranks(spark):
    df = spark.createDataFrame([(i, float(i % 7), float(i % 3) if i % 5 else None) for i in range(60)],
                               "user_id long, a double, b double")
    small = ranking.ranked_features(df, ("a", "b")).orderBy("user_id").collect()
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        large = ranking.ranked_features(df, ("a", "b")).orderBy("user_id").collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    expected = df.toPandas()[["a", "b"]].rank(pct=True)
    for row, again, a, b in zip(small, large, expected.a, expected.b):
        assert row == again and row.pct_a == pytest.approx(a)
        assert row.pct_b is None and b != b or row.pct_b == pytest.approx(b)


def test_ranks_among_other_users_never_fall_as_values_rise(spark):
    first = spark.createDataFrame([(i, float(v)) for i, v in enumerate([1, 1, 3, 5])], "user_id long, a double")
    new = spark.createDataFrame([(10 + i, v) for i, v in enumerate([0.0, 1.0, 2.0, 3.0, 9.0, None])], "user_id long, a double")
    rows = ranking.ranked_features(new, ("a",), among=first).orderBy("user_id").collect()
    assert [r.pct_a for r in rows] == [0.25, 0.375, 0.625, 0.75, 1.0, None]
    assert [r.pctdesc_a for r in rows] == [1.0, 0.875, 0.625, 0.5, 0.25, None]


def _scores(spark, values):
    cols = ", ".join(f"score_{k} double" for k in PERK_KEYS)
    return spark.createDataFrame([(1, *values)], f"user_id long, {cols}")


def test_equal_scores_go_to_first_listed_perk(spark):
    row = perks.assign_segments(_scores(spark, [0.5] * 5)).first()
    assert row["rule_based_segment"] == "exclusive_discounts"
    assert row["segment_label"] == "Price-Sensitive Users"


def test_margin_and_runner_up_follow_the_tie_rule(spark):
    assigned = perks.assign_segments(_scores(spark, [0.1, 0.7, 0.2, 0.7, 0.3]))
    row = perks.perk_margin(assigned).first()
    assert (row["best_segment"], row["runner_up_segment"], row["margin"]) == (
        "free_checked_bag", "free_hotel_meal", 0.0)


def test_segment_shares_round_half_up(spark):
    counts = [("exclusive_discounts", 1387), ("free_hotel_meal", 1259), ("no_cancellation_fees", 1246),
              ("free_hotel_night_with_flight", 1132), ("free_checked_bag", 974)]
    rows = [(k, "l", "p") for k, n in counts for _ in range(n)]
    df = spark.createDataFrame(rows, "rule_based_segment string, segment_label string, assigned_perk string")
    got = [(r["rule_based_segment"], r["user_share_pct"]) for r in reports.segment_summary(df).collect()]
    assert [p for _, p in got] == [23.1, 21.0, 20.8, 18.9, 16.2]
    assert [k for k, _ in got] == [k for k, _ in counts]


def test_dbscan_small_example(spark):
    df = spark.createDataFrame([(i + 1, float(v)) for i, v in enumerate([0, 0.1, 0.2, 5, 5.1, 5.2, 20])],
                               "uid long, x double")
    got = sorted((r["uid"], r["cluster"]) for r in dbscan(df, "uid", ["x"], 0.15, 3).collect())
    assert [c for _, c in got] == [2, 2, 2, 5, 5, 5, -1]


def test_validation_counts_each_rule(spark):
    rows = [(0, None, True, None), (-1, 2, None, None), (3, 0, True, 0.1)]
    df = spark.createDataFrame(rows, "nights int, rooms int, flight_discount boolean, flight_discount_amount double")
    for c, typ in [("check_in_time", "timestamp_ntz"), ("check_out_time", "timestamp_ntz"),
                   ("departure_time", "timestamp_ntz"), ("return_time", "timestamp_ntz"),
                   ("flight_booked", "boolean"), ("hotel_booked", "boolean"), ("trip_id", "string"),
                   ("hotel_discount", "boolean"), ("hotel_discount_amount", "double"), ("seats", "int"),
                   ("base_fare_usd", "double"), ("hotel_price_per_room_night_usd", "double"),
                   ("home_airport_lat", "double"), ("home_airport_lon", "double"),
                   ("destination_airport_lat", "double"), ("destination_airport_lon", "double")]:
        df = df.withColumn(c, F.lit(None).cast(typ))
    got = {r["rule"]: (r["violations"], r["share"]) for r in cleaning.validate_bookings(df).collect()}
    assert len(got) == 8
    assert got["nights_not_positive"] == (2, 2 / 3)
    assert got["discount_without_amount"] == (1, 1 / 3)
    assert got["quantity_not_positive"] == (1, 1 / 3)
    assert got["negative_price"] == (0, 0.0)
    assert not math.isnan(got["booking_without_trip"][1])


@pytest.mark.parametrize("value,expected", [("  Zürich ", "zürich"), ("ÉLAN ", "élan"), (None, None)])
def test_name_key_strips_unicode_space_and_lowers(spark, value, expected):
    from perkfit.functions.text import name_key
    df = spark.createDataFrame([(value,)], "n string")
    assert df.select(name_key("n")).first()[0] == expected


def test_salting_hot_users_changes_no_rows(spark):
    from tests.builders import golden_tables
    t = golden_tables(spark)
    plain = enrich.enrich_sessions(t.sessions, t.users, t.flights, t.hotels, hot_rows=None)
    salted = enrich.enrich_sessions(t.sessions, t.users, t.flights, t.hotels, hot_rows=2)
    assert sorted(map(tuple, plain.collect()), key=str) == sorted(map(tuple, salted.collect()), key=str)
    assert salted.columns == plain.columns
    a = cohort.active_cohort(plain, hot_rows=None)
    b = cohort.active_cohort(salted, hot_rows=3)
    assert a.count() == b.count() == 16 and a.exceptAll(b).count() == 0


def test_cohort_counts_stored_rows_once_and_leaves_them_in_place(spark, scratch):
    """Repeated rows count and stay repeated, rows without a user never count, and a short list is broadcast."""
    rows = browsing(1, "2023-02-01", 7, 0) + browsing(2, "2023-02-01", 7, 10) + browsing(None, "2023-02-01", 9, 20)
    t = tables(spark, rows + rows[:1])
    enrich.enrich_sessions(t.sessions, t.users, t.flights, t.hotels).write.parquet(f"{scratch}/joined")
    joined = spark.read.parquet(f"{scratch}/joined")
    active = cohort.active_cohort(joined)
    assert sorted(r["session_id"] for r in active.collect()) == sorted(r[0] for r in rows[:7] + rows[:1])
    plan = cohort.active_cohort(joined)._jdf.queryExecution()
    assert plan.optimizedPlan().toString().count("Relation [session_id") == 1
    assert "hashpartitioning" not in plan.executedPlan().toString()


def test_country_mix_ignores_case_and_surrounding_space(spark):
    # Made-up countries with dirty spellings and a missing value.
    rows = [(1, " Norway", "a"), (2, "NORWAY ", "a"), (3, "norway", "b"), (4, None, "b"), (5, " Ísland", "a")]
    df = spark.createDataFrame(rows, "user_id long, home_country string, rule_based_segment string")
    got = {(r["country"], r["rule_based_segment"]): (r["users"], r["share_of_country"])
           for r in reports.segment_by_country(df).collect()}
    assert got == {("norway", "a"): (2, 2 / 3), ("norway", "b"): (1, 1 / 3), (None, "b"): (1, 1.0),
                   ("ísland", "a"): (1, 1.0)}


def test_demographics_count_women_in_any_case(spark):
    rows = [(1, "F", True, False, 30), (2, "f", False, None, None), (3, "M", None, True, 50), (4, None, None, None, 40)]
    df = spark.createDataFrame(rows, "user_id long, gender string, married boolean, has_children boolean, "
                                     "age_at_dataset_end long").withColumn("rule_based_segment", F.lit("a"))
    row = reports.segment_demographics(df).first()
    assert (row["users"], row["avg_age"], row["female_share"], row["married_share"], row["children_share"]) == (
        4, 40.0, 0.5, 0.25, 0.25)
