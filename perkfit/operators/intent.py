"""How likely a visit is to end in a booking, learned from earlier visits.

Earlier visits are counted by how much the customer clicked and which
discounts were on show; a later visit gets the share of bookings among those
like it.  Kinds of visit that are rare lean towards the overall share.  Counts
are exact, so the same input always gives the same scores.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perkfit.functions.columns import is_true

# Visits at the overall share that are added to every kind of visit.
PRIOR_VISITS = 5


def _kind() -> Column:
    """Clicks in steps of a fifth or so, and the discounts shown; missing values are a step of their own."""
    clicks = F.floor(4 * F.log2(1 + F.greatest("page_clicks", F.lit(0)).cast("double")))
    return F.struct(F.when(F.col("page_clicks").isNull(), -1).otherwise(clicks).alias("clicks"),
                    is_true("flight_discount").alias("flight"), is_true("hotel_discount").alias("hotel"))


def booking_intent(sessions: DataFrame, since: str) -> DataFrame:
    """``session_id, booking_probability`` of every visit that starts at ``since`` or later.

    Only earlier visits are learned from. Without any, every probability is one half.
    """
    visits = sessions.dropDuplicates(["session_id"]).withColumn("kind", _kind())
    later = F.col("session_start") >= F.lit(since).cast(sessions.schema["session_start"].dataType)
    booked = (is_true("flight_booked") | is_true("hotel_booked")) & ~F.coalesce("cancellation", F.lit(True))
    kinds = visits.filter(~later).groupBy("kind").agg(F.count("*").alias("visits"), F.count_if(booked).alias("bookings"))
    # One row for each kind of visit: there are a few hundred.
    overall = kinds.agg(((F.coalesce(F.sum("bookings"), F.lit(0)) + 1) / (F.coalesce(F.sum("visits"), F.lit(0)) + 2)).alias("share"))
    scored = visits.filter(later).select("session_id", "kind").join(F.broadcast(kinds), "kind", "left").crossJoin(F.broadcast(overall))
    known = F.coalesce("visits", F.lit(0)) + PRIOR_VISITS
    return scored.select("session_id", (
        (F.coalesce("bookings", F.lit(0)) + PRIOR_VISITS * F.col("share")) / known).alias("booking_probability"))
