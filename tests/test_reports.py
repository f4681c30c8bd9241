"""Reports over small tables whose results are worked out by hand or in plain Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from perkfit.functions.text import name_key
from perkfit.operators import analysis, cleaning, quality, reports
from perkfit.plans import jobs
from perkfit.sources.sinks import write_table
from perkfit.sources.tables import read_table
from tests.compare import data_dir

FLAGS = "flight_booked boolean, hotel_booked boolean, cancellation boolean"


def test_cancellations_and_bookings_by_type(spark):
    rows = spark.createDataFrame(
        [(True, True, False), (True, True, True), (True, True, None), (True, False, False), (True, None, False),
         (False, True, True), (None, None, True), (False, False, False)], FLAGS)
    rows = cleaning.with_any_booking(rows)
    found = {r[0]: tuple(r)[1:] for r in analysis.cancellations_by_type(rows).collect()}
    assert found == {"bundled": (3, 1, 1 / 3), "flight_only": (2, 0, 0.0), "hotel_only": (1, 1, 1.0), "none": (2, 1, 0.5)}
    mix = {r.booking_type: (r.bookings, r.share_pct) for r in analysis.booking_mix(rows).collect()}
    assert mix == {"bundled": (1, pytest.approx(33.3, abs=0.05)), "flight_only": (2, pytest.approx(66.7, abs=0.05))}


def test_airline_share_counts_trips_once(spark):
    may, june = dt.datetime(2023, 5, 31, 23), dt.datetime(2023, 6, 1)
    rows = [("a", may, "Blue Air"), ("a", may, "Blue Air"), ("b", may, " BLUE air "), ("c", may, "Green"), ("d", june, "Green"),
            ("e", None, "Green"), ("f", june, None)]
    table = spark.createDataFrame(rows, "trip_id string, departure_time timestamp_ntz, trip_airline string")
    found = {(r.month.month, r.airline): (r.trips, r.share) for r in analysis.airline_share(table).collect()}
    assert found == {(5, "blue air"): (2, 2 / 3), (5, "green"): (1, 1 / 3), (6, "green"): (1, 0.5), (6, None): (1, 0.5)}


def test_segment_means_skip_missing_values(spark):
    table = spark.createDataFrame([("s", 1, 2.0), ("s", 2, None), ("t", None, None)], "rule_based_segment string, n int, x double")
    found = {tuple(r)[:2]: tuple(r)[2:] for r in reports.segment_feature_means(table, ["n", "x"]).collect()}
    assert found == {("s", "n"): (2, 1.5), ("s", "x"): (1, 2.0), ("t", "n"): (0, None), ("t", "x"): (0, None)}


def test_cohort_funnel_counts_every_stage(spark):
    base = data_dir("sf0.001")
    read = lambda name: [r.asDict() for r in spark.read.parquet(f"{base}/{name}.parquet").collect()]
    copies = {name: defaultdict(int) for name in ("users", "flights", "hotels")}
    for name, key in (("users", "user_id"), ("flights", "trip_id"), ("hotels", "trip_id")):
        for row in read(name):
            copies[name][row[key]] += 1
    sessions = read("sessions")

    def joined(row):
        trip = row["trip_id"]
        times = max(1, copies["flights"][trip]) * max(1, copies["hotels"][trip]) if trip is not None else 1
        return times * (max(1, copies["users"][row["user_id"]]) if row["user_id"] is not None else 1)

    recent = [r for r in sessions if r["session_start"] and r["session_start"] > dt.datetime(2023, 1, 4)]
    per_user = defaultdict(int)
    for row in recent:
        per_user[row["user_id"]] += joined(row)
    active = {u for u, n in per_user.items() if u is not None and n > 7}
    users = lambda rows: len({r["user_id"] for r in rows} - {None})
    cohort = [r for r in recent if r["user_id"] in active]
    expected = [("sessions", len(sessions), users(sessions)), ("joined", sum(map(joined, sessions)), users(sessions)),
                ("recent", sum(map(joined, recent)), users(recent)), ("cohort", sum(map(joined, cohort)), len(active))]
    assert [tuple(r)[1:] for r in sorted(jobs.cohort_funnel(spark, base).collect())] == expected


def test_validation_while_writing_gives_the_same_report(spark, scratch):
    cohort = jobs.active_cohort(spark, data_dir("sf0.001"))
    rows, report = cleaning.validated_on_the_way(cohort)
    write_table(cleaning.clean_sessions(rows), f"{scratch}/cleaned")
    assert sorted(report().collect()) == sorted(cleaning.validate_bookings(cohort).collect())


@pytest.mark.parametrize("fmt", ["orc", "json"])
def test_tables_in_other_formats(spark, scratch, fmt):
    table = spark.createDataFrame([(1, "a", 0.5), (2, None, None)], "id long, name string, x double")
    write_table(table.limit(1), f"{scratch}/t", fmt)
    path = write_table(table, f"{scratch}/t", fmt, partition_by=["id"])
    back = read_table(spark, path, table.schema, fmt=fmt)
    assert sorted(back.collect()) == sorted(table.collect())


def test_bucketed_tables_join_without_a_shuffle(spark):
    for name in ("visits_by_user", "users_by_user"):
        write_table(spark.range(100).withColumnRenamed("id", "user_id"), name, buckets=(4, "user_id"))
    joined = spark.table("visits_by_user").join(spark.table("users_by_user").hint("merge"), "user_id").groupBy("user_id").count()
    assert "Exchange" not in joined._jdf.queryExecution().sparkPlan().toString()
    assert "hashpartitioning" not in joined._jdf.queryExecution().executedPlan().toString()
    assert joined.count() == 100
    with pytest.raises(ValueError):
        write_table(spark.range(1), "/some/path", buckets=(4, "id"))


def test_perks_with_unusual_spaces_are_one_name(spark):
    names = spark.createDataFrame([(" Free_Hotel_Meal　",), ("free_hotel_meal",)], "perk string")
    assert names.select(name_key("perk")).distinct().count() == 1


def test_rows_of_a_key_differ_by_the_place_of_a_null(spark):
    rows = spark.createDataFrame([(1, "x", None), (1, None, "x"), (2, "x", None), (2, "x", None), (None, "a", "b"), (None, "c", "d")],
                                 "k long, a string, b string")
    assert tuple(quality.key_duplicates(rows, "t", "k").first()) == ("t", "k", 2, 2, 1)
