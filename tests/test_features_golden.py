"""All 52 features on a hand-worked example, and the steps that lead to them."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from perkfit.config import CohortRule
from perkfit.operators import cleaning, cohort, enrich, features
from perkfit.sources.tables import Tables
from tests.builders import golden_tables


@pytest.fixture(scope="module")
def chain(spark):
    t = golden_tables(spark)
    joined = enrich.enrich_sessions(t.sessions, t.users, t.flights, t.hotels)
    coh = cohort.active_cohort(joined)
    cleaned = cleaning.clean_sessions(coh)
    feats = {r["user_id"]: r.asDict() for r in features.user_features(cleaned).collect()}
    return joined, coh, cleaned, feats


EXPECTED = {
    "total_sessions": (8, 8), "total_page_clicks": (81, 8), "avg_page_clicks_per_session": (10.13, 1.0),
    "trip_session_count": (4, 0), "trip_sessions_share": (0.5, 0.0), "avg_clicks_trip_sessions": (17.5, None),
    "completed_flight_bookings": (2, 0), "completed_hotel_bookings": (2, 0), "completed_any_bookings": (3, 0),
    "cancellation_count": (1, 0), "flight_booking_rate": (0.25, 0.0), "hotel_booking_rate": (0.25, 0.0),
    "overall_booking_rate": (0.375, 0.0), "cancellation_rate": (0.125, 0.0), "hotel_attach_rate": (0.5, None),
    "return_flight_booking_rate": (0.5, None), "days_since_last_session": (14, 0),
    "days_since_last_booking": (42, None), "active_span_days": (56, 7), "customer_age_months": (4, None),
    "sessions_per_month": (2.0, None), "bookings_per_month": (0.75, None), "avg_base_fare_usd": (200.0, None),
    "avg_hotel_price_per_room_night_usd": (125.0, None), "avg_nights": (1.0, None),
    "avg_nights_fixed": (2.5, None), "unique_airlines_booked": (1, 0), "avg_trip_distance_km": (8339.62, None),
    "max_trip_distance_km": (10007.54, None), "total_trip_distance_km": (16679.24, None),
    "avg_trip_duration_days": (Decimal("3.50"), None), "max_trip_duration_days": (Decimal("3.50"), None),
    "unique_destinations_count": (2, 0), "avg_departure_hour": (11.5, None), "weekend_trip_share": (0.5, None),
    "avg_checked_bags": (1.5, None), "avg_seats_booked": (1.5, None), "avg_rooms_booked": (1.5, None),
    "flight_discount_seen_rate": (0.375, 0.0), "hotel_discount_seen_rate": (0.25, 0.0),
    "flight_discount_booking_rate": (0.333, None), "hotel_discount_booking_rate": (0.5, None),
    "avg_flight_discount_amount": (0.22, None), "avg_hotel_discount_amount": (0.2, None),
    "avg_total_discount_amount": (0.08, 0.0), "age_at_dataset_end": (32, None), "gender": ("F", None),
    "married": (True, False), "has_children": (False, False), "home_country": ("aland", None),
    "home_city": ("alpha", None), "home_airport": ("AAA", None),
}


def test_row_counts_and_reference_time(chain):
    joined, coh, _, _ = chain
    assert joined.count() == 24
    assert coh.count() == 16
    assert cohort.reference_time(coh).first()["ref_time"] == dt.datetime(2023, 3, 15, 12, 0)


def test_cohort_keeps_only_active_users(chain):
    _, coh, _, feats = chain
    assert sorted(feats) == [1, 2]
    assert {r["user_id"] for r in coh.select("user_id").distinct().collect()} == {1, 2}


def test_feature_columns_in_order(chain):
    _, _, cleaned, _ = chain
    assert features.user_features(cleaned).columns == ["user_id", *features.FEATURES]
    assert len(features.FEATURES) == 52


@pytest.mark.parametrize("name", list(EXPECTED))
def test_feature_values(chain, name):
    feats = chain[3]
    for user, want in zip((1, 2), EXPECTED[name]):
        assert feats[user][name] == want, (user, name, feats[user][name], want)


def test_cleaning_adds_two_columns_and_keeps_rows(chain):
    _, coh, cleaned, _ = chain
    assert cleaned.columns == coh.columns + ["any_booking", "nights_fixed"]
    fixed = {r["session_id"]: r["nights_fixed"] for r in cleaned.filter("hotel_name is not null").collect()}
    assert fixed == {"2": 3, "4": 2, "5": 3}


def test_empty_cohort_gives_no_rows_and_all_columns(spark, chain):
    _, _, cleaned, _ = chain
    empty = features.user_features(cleaned.limit(0))
    assert empty.count() == 0
    assert len(empty.columns) == 53


def test_other_sources_and_running_aggregates_give_the_same_features(spark, chain):
    _, _, cleaned, _ = chain
    tables = golden_tables(spark)
    plain = features.user_features(cleaned)
    flown = tables.sessions.join(tables.flights, "trip_id")
    for other in (features.user_features(cleaned, people=tables.users, flown=flown),
                  features.features_from_aggregates(features.running_aggregates(cleaned))):
        assert other.columns == plain.columns
        assert plain.exceptAll(other).count() == 0 and other.exceptAll(plain).count() == 0


def test_active_users_are_counted_without_joining_rows(spark):
    """Users, flights and hotels with repeated keys multiply a session's rows."""
    t = golden_tables(spark)
    tables = Tables(t.sessions.union(t.sessions.limit(3)), t.users.union(t.users.limit(1)),
                    t.flights.union(t.flights).union(t.flights.limit(1)), t.hotels.union(t.hotels.limit(2)))
    joined = enrich.enrich_sessions(tables.sessions, tables.users, tables.flights, tables.hotels)
    for more_than in (0, 7, 20):
        rule = CohortRule(more_than=more_than)
        active = cohort.count_active_users(tables, rule)
        expected = cohort.active_users(cohort.after_cutoff(joined, rule), rule)
        assert sorted(active.select("user_id", "recent_rows").collect()) == sorted(expected.collect())
        direct, counted = cohort.enriched_cohort(tables, active, rule), cohort.active_cohort(joined, rule)
        assert direct.columns == counted.columns and direct.count() == counted.count()
        assert direct.exceptAll(counted).count() == 0
