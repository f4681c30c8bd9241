"""Validation and repair of booking fields on cohort rows.

Cleaning never drops or adds a row.  It adds ``any_booking`` (a flight or a
hotel was booked; NULL counts as not booked) and ``nights_fixed`` beside the
raw ``nights``: a positive ``nights`` is kept, a NULL stays NULL, and a zero
or negative count is repaired from the stay itself as the calendar days from
check-in to check-out, at least one night.

Validation counts the rows that break each booking-field rule in one pass
(one aggregation of conditional counts, then an unpivot to one row per rule).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from perkfit.functions.columns import completed_flight, duration_days, haversine_km, sum_or_zero


def with_any_booking(df: DataFrame) -> DataFrame:
    """Add ``any_booking``: flight_booked or hotel_booked is true (NULL as false)."""
    return df.withColumn(
        "any_booking",
        F.coalesce(F.col("flight_booked"), F.lit(False)) | F.coalesce(F.col("hotel_booked"), F.lit(False)))


def nights_fixed() -> Column:
    """Repaired night count: ``nights`` when positive, else the stay's calendar days (at least 1)."""
    stay_days = F.datediff(F.to_date("check_out_time"), F.to_date("check_in_time"))
    return (F.when(F.col("nights").isNull(), F.lit(None).cast("int"))
            .when(F.col("nights") > 0, F.col("nights"))
            .otherwise(F.greatest(stay_days, F.lit(1)).cast("int")))


def with_nights_fixed(df: DataFrame) -> DataFrame:
    """Add ``nights_fixed`` beside the raw ``nights``."""
    return df.withColumn("nights_fixed", nights_fixed())


def clean_sessions(cohort: DataFrame) -> DataFrame:
    """The cleaned table: every cohort row and column, plus any_booking and nights_fixed."""
    return with_nights_fixed(with_any_booking(cohort))


def _any_true(*preds: Column) -> Column:
    out = F.lit(False)
    for p in preds:
        out = out | F.coalesce(p, F.lit(False))
    return out


def booking_rules() -> list[tuple[str, Column]]:
    """The booking-field rules, as (name, predicate that marks a breaking row).

    A comparison involving NULL does not break a rule.
    """
    booked = _any_true(F.col("flight_booked"), F.col("hotel_booked"))
    return [
        ("nights_not_positive", F.col("nights") <= 0),
        ("checkout_not_after_checkin", F.col("check_out_time") <= F.col("check_in_time")),
        ("return_not_after_departure", F.col("return_time") <= F.col("departure_time")),
        ("booking_without_trip", booked & F.col("trip_id").isNull()),
        ("discount_without_amount", _any_true(
            F.col("flight_discount") & F.col("flight_discount_amount").isNull(),
            F.col("hotel_discount") & F.col("hotel_discount_amount").isNull())),
        ("quantity_not_positive", _any_true(F.col("seats") <= 0, F.col("rooms") <= 0)),
        ("negative_price", _any_true(F.col("base_fare_usd") < 0,
                                     F.col("hotel_price_per_room_night_usd") < 0)),
        ("flight_missing_coordinate", F.coalesce(F.col("flight_booked"), F.lit(False)) & (
            F.col("home_airport_lat").isNull() | F.col("home_airport_lon").isNull()
            | F.col("destination_airport_lat").isNull() | F.col("destination_airport_lon").isNull())),
    ]


def _rule_counts(rules: list[tuple[str, Column]]) -> list[Column]:
    return [F.count(F.lit(1)).alias("total"), *[F.count_if(pred).alias(name) for name, pred in rules]]


def _report(counts: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame:
    long = counts.unpivot("total", [name for name, _ in rules], "rule", "violations")
    return long.select(
        "rule", F.col("violations").cast("bigint").alias("violations"),
        F.try_divide(F.col("violations").cast("double"), F.col("total")).alias("share"))


def validate_bookings(cohort: DataFrame, rules: list[tuple[str, Column]] | None = None) -> DataFrame:
    """``rule, violations, share``: rows breaking each rule and their share of all rows."""
    rules = rules or booking_rules()
    return _report(cohort.agg(*_rule_counts(rules)), rules)


def validated_on_the_way(cohort: DataFrame) -> tuple[DataFrame, Callable[[], DataFrame]]:
    """``cohort``, whose rows are validated as they are written, and a function that gives the report afterwards.

    The report is that of :func:`validate_bookings`, without a second look at the rows.
    """
    rules, seen = booking_rules(), Observation("booking rules")

    def report() -> DataFrame:
        names = ["total", *[name for name, _ in rules]]
        counts = cohort.sparkSession.createDataFrame([[seen.get[n] for n in names]], ", ".join(f"{n} long" for n in names))
        return _report(counts, rules)

    return cohort.observe(seen, *_rule_counts(rules)), report


def session_measures(cleaned: DataFrame) -> DataFrame:
    """Per cleaned row: trip distance, trip duration and total discount amount, unrounded.

    ``trip_distance_km`` is set only for completed flights with all four
    coordinates; ``trip_duration_days`` whenever the return is after the
    departure.
    """
    return cleaned.select("session_id", "user_id", "trip_id", *session_measure_columns())


def session_measure_columns() -> list[Column]:
    distance = haversine_km("home_airport_lat", "home_airport_lon",
                            "destination_airport_lat", "destination_airport_lon")
    return [
        F.when(completed_flight(), distance).alias("trip_distance_km"),
        duration_days("departure_time", "return_time").alias("trip_duration_days"),
        sum_or_zero("flight_discount_amount", "hotel_discount_amount").alias("total_discount_amount"),
    ]
