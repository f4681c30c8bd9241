"""Fifty-two behavioural features per active customer.

``user_features`` aggregates a user's cleaned cohort rows in one grouped
aggregation: base measures (counts, sums, conditional means, sets of
airlines and destinations) are computed once per user and every ratio is
derived from them afterwards.  The reference instant ``ref`` (the latest
session start of the cohort) is the maximum of the per-user latest starts, so
it is read from the aggregated rows instead of a second scan of sessions, and
joined back as a single broadcast row.

Two choices keep the plan hash-based and single-shuffle:

* distinct airlines and destinations are counted by grouping on the pairs of
  user and value first, so no task holds a set for each user;
* the greatest home-country, city, airport and gender text comes from the
  user's own few rows in ``users``, not from every session.

If the input is already partitioned by ``user_id`` (as the cohort is, coming
out of the user join), the aggregation adds no shuffle at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from perkfit.functions.columns import (
    completed_any,
    completed_flight,
    completed_hotel,
    distinct_if,
    max_if,
    mean_if,
    months_between_wallclock,
    rate,
    round_half_up,
)
from perkfit.operators.cleaning import session_measure_columns
from perkfit.operators.cohort import with_reference_time

ENGAGEMENT = ("total_sessions", "total_page_clicks", "avg_page_clicks_per_session",
              "trip_session_count", "trip_sessions_share", "avg_clicks_trip_sessions")
CONVERSION = ("completed_flight_bookings", "completed_hotel_bookings", "completed_any_bookings",
              "cancellation_count", "flight_booking_rate", "hotel_booking_rate",
              "overall_booking_rate", "cancellation_rate", "hotel_attach_rate",
              "return_flight_booking_rate")
RECENCY = ("days_since_last_session", "days_since_last_booking", "active_span_days",
           "customer_age_months", "sessions_per_month", "bookings_per_month")
SPEND = ("avg_base_fare_usd", "avg_hotel_price_per_room_night_usd", "avg_nights",
         "avg_nights_fixed", "unique_airlines_booked")
DISTANCE = ("avg_trip_distance_km", "max_trip_distance_km", "total_trip_distance_km")
TRIPS = ("avg_trip_duration_days", "max_trip_duration_days", "unique_destinations_count",
         "avg_departure_hour", "weekend_trip_share", "avg_checked_bags", "avg_seats_booked",
         "avg_rooms_booked")
DISCOUNTS = ("flight_discount_seen_rate", "hotel_discount_seen_rate",
             "flight_discount_booking_rate", "hotel_discount_booking_rate",
             "avg_flight_discount_amount", "avg_hotel_discount_amount",
             "avg_total_discount_amount")
DEMOGRAPHICS = ("age_at_dataset_end", "gender", "married", "has_children", "home_country",
                "home_city", "home_airport")

FAMILIES: dict[str, tuple[str, ...]] = {
    "engagement": ENGAGEMENT,
    "conversion": CONVERSION,
    "recency": RECENCY,
    "spend": SPEND,
    "distance": DISTANCE,
    "trips": TRIPS,
    "discounts": DISCOUNTS,
    "demographics": DEMOGRAPHICS,
}
FEATURES: tuple[str, ...] = tuple(c for fam in FAMILIES.values() for c in fam)

_DURATION = T.DecimalType(24, 2)


TEXTS = ("gender", "home_country", "home_city", "home_airport")


def _base_measures() -> dict[str, Column]:
    fl, ho, bk = completed_flight(), completed_hotel(), completed_any()
    has_trip = F.col("trip_id").isNotNull()
    weekend = F.dayofweek("departure_time").isin(1, 7)
    return {
        "n": F.count(F.lit(1)),
        "total_page_clicks": F.sum("page_clicks"),
        "avg_page_clicks_per_session": round_half_up(F.avg("page_clicks"), 2),
        "trip_session_count": F.count_if(has_trip),
        "avg_clicks_trip_sessions": mean_if("page_clicks", has_trip),
        "completed_flight_bookings": F.count_if(fl),
        "completed_hotel_bookings": F.count_if(ho),
        "completed_any_bookings": F.count_if(bk),
        "cancellation_count": F.count_if(F.col("cancellation")),
        "_fl_with_hotel": F.count_if(fl & F.col("hotel_booked")),
        "_fl_with_return": F.count_if(fl & F.col("return_flight_booked")),
        "_last_start": F.max("session_start"),
        "_first_start": F.min("session_start"),
        "_last_booking_start": max_if("session_start", bk),
        "_sign_up": F.min("sign_up_date"),
        "avg_base_fare_usd": mean_if("base_fare_usd", fl),
        "avg_hotel_price_per_room_night_usd": mean_if("hotel_price_per_room_night_usd", ho),
        "avg_nights": mean_if("nights", ho),
        "avg_nights_fixed": mean_if("nights_fixed", ho),
        "avg_trip_distance_km": round_half_up(F.avg("trip_distance_km"), 2),
        "max_trip_distance_km": round_half_up(F.max("trip_distance_km"), 2),
        "total_trip_distance_km": round_half_up(F.sum("trip_distance_km"), 2),
        "avg_trip_duration_days": F.round(F.avg(F.when(fl, F.col("trip_duration_days"))), 2).cast(_DURATION) ,
        "max_trip_duration_days": F.round(F.max(F.when(fl, F.col("trip_duration_days"))), 2).cast(_DURATION) ,
        "avg_departure_hour": mean_if(F.hour("departure_time"), fl),
        "_fl_weekend": F.count_if(fl & weekend),
        "avg_checked_bags": mean_if("checked_bags", fl),
        "avg_seats_booked": mean_if("seats", fl),
        "avg_rooms_booked": mean_if("rooms", ho),
        "_fd": F.count_if(F.col("flight_discount")),
        "_hd": F.count_if(F.col("hotel_discount")),
        "_fd_fl": F.count_if(F.col("flight_discount") & fl),
        "_hd_ho": F.count_if(F.col("hotel_discount") & ho),
        "avg_flight_discount_amount": mean_if("flight_discount_amount", F.col("flight_discount")),
        "avg_hotel_discount_amount": mean_if("hotel_discount_amount", F.col("hotel_discount")),
        "avg_total_discount_amount": round_half_up(F.avg("total_discount_amount"), 2),
        "_birthdate": F.max("birthdate"),
        "married": F.bool_or(F.coalesce(F.col("married"), F.lit(False))),
        "has_children": F.bool_or(F.coalesce(F.col("has_children"), F.lit(False))),
    }


def _derived(ref: Column) -> dict[str, Column]:
    n = F.col("n")
    fl_n = F.col("completed_flight_bookings")
    tenure = months_between_wallclock(ref, F.col("_sign_up"))
    return {
        "total_sessions": n,
        "trip_sessions_share": rate(F.col("trip_session_count"), n),
        "flight_booking_rate": rate(fl_n, n),
        "hotel_booking_rate": rate(F.col("completed_hotel_bookings"), n),
        "overall_booking_rate": rate(F.col("completed_any_bookings"), n),
        "cancellation_rate": rate(F.col("cancellation_count"), n),
        "hotel_attach_rate": rate(F.col("_fl_with_hotel"), fl_n),
        "return_flight_booking_rate": rate(F.col("_fl_with_return"), fl_n),
        "days_since_last_session": F.datediff(F.to_date(ref), F.to_date("_last_start")),
        "days_since_last_booking": F.datediff(F.to_date(ref), F.to_date("_last_booking_start")),
        "active_span_days": F.datediff(F.to_date("_last_start"), F.to_date("_first_start")),
        "customer_age_months": F.floor(tenure).cast("bigint"),
        "sessions_per_month": round_half_up(F.try_divide(n.cast("double"), tenure), 2),
        "bookings_per_month": round_half_up(
            F.try_divide(F.col("completed_any_bookings").cast("double"), tenure), 2),
        "weekend_trip_share": rate(F.col("_fl_weekend"), fl_n),
        "flight_discount_seen_rate": rate(F.col("_fd"), n),
        "hotel_discount_seen_rate": rate(F.col("_hd"), n),
        "flight_discount_booking_rate": rate(F.col("_fd_fl"), F.col("_fd")),
        "hotel_discount_booking_rate": rate(F.col("_hd_ho"), F.col("_hd")),
        "age_at_dataset_end": F.floor(
            months_between_wallclock(ref, F.col("_birthdate")) / 12).cast("bigint"),
    }


def with_session_measures(cleaned: DataFrame) -> DataFrame:
    """Add trip_distance_km, trip_duration_days and total_discount_amount per row."""
    return cleaned.select("*", *session_measure_columns())


def booked_variety(cleaned: DataFrame) -> DataFrame:
    """Distinct airlines and destinations of each user's completed flights; users without any are left out."""
    pair = F.inline(F.array(*[F.struct(F.lit(c).alias("kind"), F.col(c).alias("value")) for c in ("trip_airline", "destination")]))
    pairs = cleaned.filter(completed_flight()).select("user_id", pair).filter(F.col("value").isNotNull()).distinct()
    return pairs.groupBy("user_id").agg(F.count_if(F.col("kind") == "trip_airline").alias("unique_airlines_booked"),
                                        F.count_if(F.col("kind") == "destination").alias("unique_destinations_count"))


def user_aggregates(cleaned: DataFrame, people: DataFrame | None = None, flown: DataFrame | None = None) -> DataFrame:
    """Per-user base measures of the cleaned rows.

    Texts and distinct values are found apart from the numbers.  Unless ``cleaned`` is a stored table, name cheaper
    sources of the same values: the users' rows as ``people``, and sessions joined to flights alone as ``flown``.
    """
    rows = with_session_measures(cleaned).filter(F.col("user_id").isNotNull())
    measures = rows.groupBy("user_id").agg(*[m.alias(n) for n, m in _base_measures().items()])
    texts = (cleaned if people is None else people).groupBy("user_id").agg(*[F.max(c).alias(c) for c in TEXTS])
    return (measures.join(booked_variety(cleaned if flown is None else flown), "user_id", "left").join(texts, "user_id", "left")
            .fillna(0, ["unique_airlines_booked", "unique_destinations_count"]))


def running_aggregates(cleaned: DataFrame) -> DataFrame:
    """What :func:`user_aggregates` returns, in the single aggregation that a stream can keep up to date.

    Texts and distinct values are held in a small set for each user.
    """
    fl = completed_flight()
    rows = with_session_measures(cleaned).filter(F.col("user_id").isNotNull())
    return rows.groupBy("user_id").agg(
        *[m.alias(n) for n, m in _base_measures().items()],
        distinct_if("trip_airline", fl).alias("unique_airlines_booked"),
        distinct_if("destination", fl).alias("unique_destinations_count"),
        *[F.array_max(F.collect_set(c)).alias(c) for c in TEXTS])


def features_from_aggregates(agg: DataFrame, ref: DataFrame | None = None) -> DataFrame:
    """The 52 features from per-user base measures (see :func:`user_aggregates`).

    ``ref`` is an optional one-row DataFrame with column ``ref_time``; by
    default it is the latest session start over ``agg``'s users.  It is a
    single row, attached by broadcast.
    """
    if ref is None:
        ref = agg.agg(F.max("_last_start").alias("ref_time"))
    with_ref = with_reference_time(agg, ref)
    derived = _derived(F.col("ref_time"))
    cols = [F.col("user_id")]
    for name in FEATURES:
        cols.append(derived[name].alias(name) if name in derived else F.col(name))
    return with_ref.select(*cols)


def user_features(cleaned: DataFrame, ref: DataFrame | None = None, people: DataFrame | None = None,
                  flown: DataFrame | None = None) -> DataFrame:
    """One row per cohort user: ``user_id`` then the 52 features in order.

    See :func:`user_aggregates` for ``people`` and ``flown``.
    """
    return features_from_aggregates(user_aggregates(cleaned, people, flown), ref)


def feature_family(features: DataFrame, family: str) -> DataFrame:
    """``user_id`` and the columns of one feature family."""
    return features.select("user_id", *FAMILIES[family])


NUMERIC_TYPES = (T.IntegerType, T.LongType, T.DoubleType, T.DecimalType, T.FloatType,
                 T.ShortType, T.ByteType)


def numeric_features(features: DataFrame) -> list[str]:
    """Feature columns of a numeric type (integer, decimal, double), in order."""
    return [f.name for f in features.schema.fields
            if f.name != "user_id" and isinstance(f.dataType, NUMERIC_TYPES)]
