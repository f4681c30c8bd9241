"""Jobs that look from the first months at later ones, and clean copies of the raw tables."""

from __future__ import annotations

import os

import pytest

from perkfit.operators import analysis, intent, quality
from perkfit.plans import jobs, kept_perks
from perkfit.plans.stages import Stages
from perkfit.session import job_dir
from perkfit.sources.tables import load_tables
from tests.builders import browsing, session_row, tables
from tests.compare import data_dir


def test_backtest_counts_repeats_and_customers_who_stay_away(spark):
    assignment = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "user_id long, rule_based_segment string")
    rows = [(1, True, True, False, True, None, 2), (1, True, True, False, True, None, 2), (1, False, True, False, None, False, None),
            (1, True, False, True, None, None, 5), (2, None, None, None, None, None, None), (9, True, True, False, True, True, 1)]
    later = spark.createDataFrame(rows, "user_id long, flight_booked boolean, hotel_booked boolean, cancellation boolean, "
                                        "flight_discount boolean, hotel_discount boolean, checked_bags int")
    found = {r.segment: tuple(r)[1:] for r in analysis.perk_backtest(assignment, later).collect()}
    assert found == {"a": (2, 1.0, pytest.approx(2 / 3), 2.0, 0.2, 0.6, 1.0), "b": (1, 0.0, None, None, None, None, None),
                     "all": (3, pytest.approx(2 / 3), pytest.approx(2 / 3), 2.0, 0.2, 0.6, 1.0)}
    assert [tuple(r)[:3] for r in analysis.perk_backtest(assignment.limit(0), later).collect()] == [("all", 0, None)]


def test_intent_learns_from_earlier_visits_only(spark):
    old = [session_row(i, 1, None, "2023-01-01 10:00:00", 40 if i % 2 else 1, fb=bool(i % 2)) for i in range(40)]
    new = [("n1", 40), ("n2", 1), ("n3", None), ("n3", None)]
    scores = []
    for booked in (False, True):
        later = [session_row(name, 1, None, "2023-06-01 00:00:00", clicks, fb=booked) for name, clicks in new]
        rows = intent.booking_intent(tables(spark, old + later).sessions, "2023-06-01 00:00:00").collect()
        scores.append({r.session_id: r.booking_probability for r in rows})
    assert scores[0] == scores[1] and set(scores[0]) == {"n1", "n2", "n3"}
    assert scores[0]["n1"] > 0.85 and scores[0]["n2"] < 0.15 and scores[0]["n3"] == pytest.approx(0.5)
    alone = intent.booking_intent(tables(spark, old).sessions, "2023-01-01 00:00:00").collect()
    assert {r.booking_probability for r in alone} == {0.5}


def test_one_row_per_key_and_what_contradicts_it(spark):
    rows = [("a", 1, None), ("a", 1, None), ("a", 2, "x"), ("a", 1, "X"), ("b", None, None), ("b", None, None), (None, 3, "y")]
    df = spark.createDataFrame(rows, "k string, n int, t string")
    kept = quality.one_row_per_key(df, "k")
    assert set(map(tuple, kept.collect())) == {("a", 1, None), ("b", None, None), (None, 3, "y")}
    assert sorted(map(tuple, quality.rows_set_aside(df, kept, "k").collect())) == [("a", 1, "X"), ("a", 2, "x")]


def test_clean_tables_stay_as_they_are_and_join_once(spark):
    base = data_dir("sf0.001")
    for r in jobs.trusted_inputs(spark, base).collect():
        assert r.repeats_dropped + r.rows_quarantined + r.rows_kept == r.rows_read
    clean = os.path.join(job_dir(spark, "trusted_inputs", base), "clean")
    assert all(r.rows_kept == r.rows_read for r in jobs.trusted_inputs(spark, clean).collect())
    assert Stages.load(spark, clean).joined.count() == load_tables(spark, clean).sessions.count()


def test_customers_keep_their_perk(spark, scratch):
    def booking(user, start):
        return [session_row(start + i, user, None, f"2023-02-{i + 1:02} 10:00:00", fb=i < user, hb=i % 2 == 0) for i in range(9)]

    first = booking(1, 100) + booking(2, 200) + booking(3, 300)
    runs = []
    for more in (booking(7, 700), booking(7, 700) + booking(8, 800) + browsing(1, "2023-03-01", 20, 900)):
        found = kept_perks.assign_newcomers(Stages(tables(spark, first)), Stages(tables(spark, first + more)), scratch)
        runs.append({r.user_id: tuple(r)[1:] for r in found.collect()})
    assert {u: r[0] for u, r in runs[1].items()} == {1: "before", 2: "before", 3: "before", 7: "after", 8: "after"}
    assert {u: r for u, r in runs[1].items() if u != 8} == runs[0]
