"""Visits in their order: journeys that lead to a booking, and accounts with several visits at once.

Rows that repeat a ``session_id`` are one visit.  Visits without a user are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from perkfit.functions.columns import is_true


def _visits(sessions: DataFrame) -> DataFrame:
    return sessions.filter("user_id IS NOT NULL").dropDuplicates(["session_id"])


def booking_journeys(sessions: DataFrame) -> DataFrame:
    """One row per journey of a customer: its visits up to and including one that books, or the last ones without any.

    ``days`` are calendar days from the first visit to the last; ``discount_before`` and ``discount_at_end`` tell
    whether a discount was on show before and during the last visit.
    """
    books = (is_true("flight_booked") | is_true("hotel_booked")) & F.coalesce(~F.col("cancellation"), F.lit(False))
    visits = _visits(sessions).select(
        "user_id", "session_id", "session_start", F.coalesce("page_clicks", F.lit(0)).alias("page_clicks"), books.alias("books"),
        (is_true("flight_discount") | is_true("hotel_discount")).alias("discount"))
    in_order = Window.partitionBy("user_id").orderBy("session_start", "session_id")
    before = F.count_if("books").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    numbered = visits.withColumns({"journey_no": before + 1, "place": F.row_number().over(in_order)})
    last = F.max(F.struct("place", "discount", "session_start"))
    # Only the last visit of a journey can book, so an earlier discount is one beyond that of the last visit.
    journeys = numbered.groupBy("user_id", "journey_no").agg(
        F.bool_or("books").alias("booked"), F.count("*").alias("visits"), F.sum("page_clicks").cast("long").alias("page_clicks"),
        F.min(F.struct("place", "session_start")).alias("first"), last.alias("last"), F.count_if("discount").alias("discounts"))
    return journeys.select(
        "user_id", "journey_no", "booked", "visits", "page_clicks",
        F.datediff(F.to_date("last.session_start"), F.to_date("first.session_start")).alias("days"),
        (F.col("discounts") > F.col("last.discount").cast("int")).alias("discount_before"), F.col("last.discount").alias("discount_at_end"))


def shared_accounts(sessions: DataFrame) -> DataFrame:
    """Accounts with visits that overlap: how many do, the most at any instant, and when that was first so.

    A visit lasts from its start up to, but not including, its end; visits that don't end after they start are left out.
    """
    visits = _visits(sessions.filter("session_end > session_start")).select("user_id", "session_id", "session_start", "session_end")
    in_order = Window.partitionBy("user_id").orderBy("session_start", "session_id")
    # A visit overlaps another if an earlier one is still open at its start, or the next one starts before its end.
    open_until = F.max("session_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    overlaps = F.coalesce(open_until > F.col("session_start"), F.lit(False)) | F.coalesce(
        F.lead("session_start").over(in_order) < F.col("session_end"), F.lit(False))
    counts = visits.withColumn("overlaps", overlaps).groupBy("user_id").agg(
        F.count("*").alias("visits"), F.count_if("overlaps").alias("overlapping_visits")).filter("overlapping_visits > 0")
    changes = visits.select("user_id", F.explode(F.array(
        F.struct(F.col("session_start").alias("instant"), F.lit(1).alias("change")),
        F.struct(F.col("session_end").alias("instant"), F.lit(-1).alias("change")))).alias("c")).groupBy("user_id", "c.instant").agg(
        F.sum("c.change").alias("change"))
    under_way = F.sum("change").over(Window.partitionBy("user_id").orderBy("instant"))
    # The smallest of (minus the count, instant) is the earliest instant with the highest count.
    peaks = changes.withColumn("less", -under_way).groupBy("user_id").agg(F.min(F.struct("less", "instant")).alias("peak"))
    return counts.join(peaks, "user_id").select("user_id", "visits", "overlapping_visits", (-F.col("peak.less")).alias("peak_visits"),
                                                F.col("peak.instant").alias("peak_at"))
