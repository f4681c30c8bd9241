"""Session-level analyses behind the segmentation's findings, and demand reports.

Conversion analyses run over cleaned cohort rows, repeats included.  Demand
reports run over the raw tables; they count distinct trips and sessions
because feeds re-send rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perkfit.functions.columns import completed_any, completed_flight, completed_hotel, is_true
from perkfit.functions.text import name_key
from perkfit.operators.reports import share_of_total

# Page-click bands: label, upper bound (inclusive), in band order.
CLICK_BANDS: tuple[tuple[str, int | None], ...] = (
    ("0-5", 5), ("6-10", 10), ("11-20", 20), ("21-40", 40), ("41+", None))


def discount_conversion(cleaned: DataFrame) -> DataFrame:
    """Conversion with and without a discount offer, per product, and the uplift."""
    rows = cleaned.select(F.explode(F.array(
        F.struct(F.lit("flight").alias("product"), F.col("flight_discount").alias("offered"),
                 completed_flight().alias("converted")),
        F.struct(F.lit("hotel").alias("product"), F.col("hotel_discount").alias("offered"),
                 completed_hotel().alias("converted")))).alias("r")).select("r.*")
    per = (rows.filter(F.col("offered").isNotNull())
           .groupBy("product", "offered")
           .agg(F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("converted")).alias("conversions"))
           .withColumn("conversion_rate", F.col("conversions") / F.col("sessions")))
    # At most two rows per product in each window partition.
    by_product = Window.partitionBy("product")
    with_offer = F.max(F.when(F.col("offered"), F.col("conversion_rate"))).over(by_product)
    without = F.max(F.when(~F.col("offered"), F.col("conversion_rate"))).over(by_product)
    return per.withColumn("uplift", with_offer - without)


def click_band(bands: tuple[tuple[str, int | None], ...] = CLICK_BANDS) -> tuple[Column, Column]:
    """(label, order) of the page-click band of each row; ``bands`` are (label, inclusive upper bound)."""
    label = F.when(F.lit(False), F.lit(None))
    order = F.when(F.lit(False), F.lit(None))
    for i, (name, upper) in enumerate(bands, start=1):
        cond = F.col("page_clicks") <= upper if upper is not None else F.lit(True)
        label = label.when(cond, F.lit(name))
        order = order.when(cond, F.lit(i))
    return label, order


def click_conversion(cleaned: DataFrame, bands: tuple[tuple[str, int | None], ...] = CLICK_BANDS) -> DataFrame:
    """Booking rate per page-click band (the last band has no upper bound)."""
    label, order = click_band(bands)
    return (cleaned.filter(F.col("page_clicks").isNotNull())
            .select(label.alias("click_band"), order.cast("int").alias("band_order"),
                    completed_any().alias("bk"))
            .groupBy("click_band", "band_order")
            .agg(F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("bk")).alias("bookings"))
            .withColumn("booking_rate", F.col("bookings") / F.col("sessions")))


def booking_type() -> Column:
    """'bundled', 'flight_only', 'hotel_only' or 'none' from the two booking flags."""
    fb, hb = is_true("flight_booked"), is_true("hotel_booked")
    return (F.when(fb & hb, "bundled").when(fb, "flight_only").when(hb, "hotel_only")
            .otherwise("none"))


def cancellations_by_type(cleaned: DataFrame) -> DataFrame:
    """Cancellations among bundled, flight-only, hotel-only and unbooked sessions."""
    return (cleaned.groupBy(booking_type().alias("booking_type"))
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.count_if(F.col("cancellation")).alias("cancellations"))
            .withColumn("cancellation_share", F.col("cancellations") / F.col("sessions")))


def booking_mix(cleaned: DataFrame) -> DataFrame:
    """Share of each booking type among completed-booking sessions."""
    counts = (cleaned.filter(completed_any())
              .groupBy(booking_type().alias("booking_type"))
              .agg(F.count(F.lit(1)).alias("bookings")))
    return counts.withColumn("share_pct", share_of_total(counts, "bookings"))


def monthly_activity(sessions: DataFrame) -> DataFrame:
    """Visits, active users, booking and cancellation sessions per calendar month.

    Re-sent copies of a session collapse in a first aggregation keyed by
    (month, session_id); the monthly counts run over one row per session.
    """
    month = F.trunc(F.to_date("session_start"), "month").alias("month")
    booked = (is_true("flight_booked") | is_true("hotel_booked")) & ~F.coalesce(F.col("cancellation"), F.lit(True))
    per_session = (sessions.groupBy(month, "session_id")
                   .agg(F.max("user_id").alias("user_id"),
                        F.bool_or(booked).alias("booked"),
                        F.bool_or(is_true("cancellation")).alias("cancelled")))
    return (per_session.groupBy("month")
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.count_distinct("user_id").alias("users"),
                 F.count_if(F.col("booked")).alias("booking_sessions"),
                 F.count_if(F.col("cancelled")).alias("cancellation_sessions")))


def cancelled_trips(sessions: DataFrame) -> DataFrame:
    """Distinct trip ids carried by a cancellation session."""
    return (sessions.filter(is_true("cancellation") & F.col("trip_id").isNotNull())
            .select("trip_id").distinct().withColumn("_cancelled", F.lit(True)))


def route_demand(flights: DataFrame, sessions: DataFrame) -> DataFrame:
    """Trips, seats, average fare and cancelled trips per (origin, destination) airport."""
    flagged = flights.distinct().join(cancelled_trips(sessions), "trip_id", "left")
    return (flagged.groupBy("origin_airport", "destination_airport")
            .agg(F.count_distinct("trip_id").alias("trips"),
                 F.sum("seats").cast("bigint").alias("seats"),
                 F.avg("base_fare_usd").alias("avg_base_fare_usd"),
                 F.count_distinct(F.when(F.col("_cancelled"), F.col("trip_id"))).alias("cancelled_trips")))


def airline_share(flights: DataFrame) -> DataFrame:
    """Monthly share of each airline (names normalised) among distinct trips."""
    rows = (flights.filter(F.col("departure_time").isNotNull())
            .select(F.trunc(F.to_date("departure_time"), "month").alias("month"),
                    name_key("trip_airline").alias("airline"), "trip_id"))
    per_airline = rows.groupBy("month", "airline").agg(F.count_distinct("trip_id").alias("trips"))
    per_month = rows.groupBy("month").agg(F.count_distinct("trip_id").alias("_month_trips"))
    return (per_airline.join(per_month, "month")
            .select("month", "airline", "trips", (F.col("trips") / F.col("_month_trips")).alias("share")))


def hotel_demand(hotels: DataFrame, sessions: DataFrame) -> DataFrame:
    """Stays, rooms, typical nights and price, and cancelled stays per hotel (names normalised)."""
    flagged = hotels.distinct().join(cancelled_trips(sessions), "trip_id", "left")
    return (flagged.groupBy(name_key("hotel_name").alias("hotel"))
            .agg(F.count_distinct("trip_id").alias("stays"),
                 F.sum("rooms").cast("bigint").alias("rooms"),
                 F.avg(F.when(F.col("nights") > 0, F.col("nights"))).alias("avg_positive_nights"),
                 F.avg("hotel_per_room_usd").alias("avg_price_usd"),
                 F.count_distinct(F.when(F.col("_cancelled"), F.col("trip_id"))).alias("cancelled_stays")))


def destination_reach(cleaned: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per destination airport: exact distinct trips and approximate distinct travellers."""
    return (cleaned.filter(completed_flight() & F.col("destination_airport").isNotNull())
            .groupBy("destination_airport")
            .agg(F.count_distinct("trip_id").alias("trips"),
                 F.approx_count_distinct("user_id", relative_error).alias("travellers")))


def cohort_retention(sessions: DataFrame) -> DataFrame:
    """Share of each first-visit-month cohort that visits again N months later.

    One row per (first_month, months_since) with visitors: ``cohort_users``
    is the number of users whose first visit fell in ``first_month``,
    ``active_users`` those of them with a visit ``months_since`` calendar
    months later (0 is the first month itself), and ``retention`` their
    share.  Users are reduced to distinct (user, month) pairs first, so a busy
    account costs one row per active month.
    """
    months = (sessions.filter(F.col("user_id").isNotNull() & F.col("session_start").isNotNull())
              .select("user_id", F.trunc(F.to_date("session_start"), "month").alias("month"))
              .distinct())
    first = months.groupBy("user_id").agg(F.min("month").alias("first_month"))
    tagged = months.join(first, "user_id").withColumn(
        "months_since", (F.months_between("month", "first_month")).cast("int"))
    counts = tagged.groupBy("first_month", "months_since").agg(F.count(F.lit(1)).alias("active_users"))
    sizes = first.groupBy("first_month").agg(F.count(F.lit(1)).alias("cohort_users"))
    return (counts.join(sizes, "first_month")
            .select("first_month", "months_since", "cohort_users", "active_users",
                    (F.col("active_users") / F.col("cohort_users")).alias("retention")))


def perk_backtest(assignment: DataFrame, later: DataFrame) -> DataFrame:
    """How the customers of each segment behaved in ``later`` joined sessions, and all of them in one row, ``all``.

    Rows are first summed per customer, so a very busy account is one row when it meets its segment.
    """
    flight, hotel = (F.coalesce(c, F.lit(False)) for c in (completed_flight(), completed_hotel()))
    counts = {
        "rows": F.count("*"), "flights": F.count_if(flight), "hotels": F.count_if(hotel), "bookings": F.count_if(flight | hotel),
        "discounted": F.count_if((flight & is_true("flight_discount")) | (hotel & is_true("hotel_discount"))),
        "bags": F.sum(F.when(flight, F.col("checked_bags"))), "with_bags": F.count(F.when(flight, F.col("checked_bags"))),
        "cancelled": F.count_if("cancellation"), "attached": F.count_if(flight & is_true("hotel_booked"))}
    behaviour = later.filter("user_id IS NOT NULL").groupBy("user_id").agg(*(c.alias(name) for name, c in counts.items()))
    users = assignment.select("user_id", F.explode(F.array("rule_based_segment", F.lit("all"))).alias("segment"), F.lit(1).alias("user"))
    # The row for all customers is there even without any.
    nobody = assignment.sparkSession.createDataFrame([(None, "all", 0)], "user_id long, segment string, user int")
    sums = users.union(nobody).join(behaviour, "user_id", "left").groupBy("segment").agg(
        F.sum("user").alias("users"), F.count("rows").alias("returned"), *(F.sum(name).alias(name) for name in counts))

    def share(part: str, whole: str, name: str) -> Column:
        return F.try_divide(F.col(part).cast("double"), F.col(whole)).alias(name)

    return sums.select(
        "segment", "users", share("returned", "users", "returned_share"), share("discounted", "bookings", "discount_booking_share"),
        share("bags", "with_bags", "avg_checked_bags"), share("cancelled", "rows", "cancellation_rate"),
        share("hotels", "rows", "hotel_booking_rate"), share("attached", "flights", "hotel_attach_rate"))
