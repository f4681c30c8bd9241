"""Reports per customer: days between visits, booking value, and what each perk offered by e-mail brought."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perkfit.functions.text import name_key

UNRECORDED = "unrecorded"


def visit_gaps(sessions: DataFrame) -> DataFrame:
    """How many days lie between consecutive visits of a customer: one row per gap that occurs.

    Visits are first counted per customer and day, so a customer with very many visits brings no more rows than
    there are days; visits of one day are 0 days apart.
    """
    visits = sessions.filter("user_id IS NOT NULL").dropDuplicates(["session_id"])
    days = visits.groupBy("user_id", F.to_date("session_start").alias("day")).agg(F.count("*").alias("visits"))
    before = F.lag("day").over(Window.partitionBy("user_id").orderBy("day"))
    since = days.select("user_id", F.datediff("day", before).alias("gap_days"), F.lit(1).cast("long").alias("gaps"))
    same_day = days.filter("visits > 1").select("user_id", F.lit(0).alias("gap_days"), (F.col("visits") - 1).alias("gaps"))
    per_customer = since.filter("gap_days IS NOT NULL").union(same_day).groupBy("user_id", "gap_days").agg(F.sum("gaps").alias("gaps"))
    counts = per_customer.groupBy("gap_days").agg(F.sum("gaps").alias("gaps"), F.count("*").alias("customers"))
    # A row for each number of days: few enough for one task.
    up_to = F.sum("gaps").over(Window.orderBy("gap_days").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return counts.select("gap_days", "gaps", "customers", (up_to / F.sum("gaps").over(Window.partitionBy())).alias("cumulative_share"))


def _worth(value: Column) -> Column:
    return F.greatest(F.coalesce(value, F.lit(0.0)), F.lit(0.0))


def customer_value(sessions: DataFrame, flights: DataFrame, hotels: DataFrame) -> DataFrame:
    """Trips of each customer and what they are worth after discounts; cancelled trips are worth nothing."""
    booked = sessions.filter("trip_id IS NOT NULL")
    trips = booked.groupBy("trip_id").agg(
        F.coalesce(F.bool_or("cancellation"), F.lit(False)).alias("cancelled"),
        *(F.coalesce(F.max(F.when(F.col(f"{kind}_discount"), F.col(f"{kind}_discount_amount"))), F.lit(0.0)).alias(f"{kind}_off")
          for kind in ("flight", "hotel")))
    fares = flights.groupBy("trip_id").agg(F.max("base_fare_usd").alias("fare"), F.lit(True).alias("flies"))
    stayed = F.greatest(F.coalesce(F.datediff(F.to_date("check_out_time"), F.to_date("check_in_time")), F.lit(1)), F.lit(1))
    nights = F.when(F.col("nights") <= 0, stayed).otherwise(F.col("nights"))
    stays = hotels.groupBy("trip_id").agg(
        F.max(F.col("hotel_per_room_usd") * F.col("rooms") * nights).alias("stay"), F.lit(True).alias("sleeps"))
    valued = trips.join(fares, "trip_id", "left").join(stays, "trip_id", "left").filter("flies OR sleeps").select(
        "trip_id", "cancelled",
        F.when(~F.col("cancelled"), _worth(F.col("fare") * (1 - F.col("flight_off")))).alias("flight_value"),
        F.when(~F.col("cancelled"), _worth(F.col("stay") * (1 - F.col("hotel_off")))).alias("hotel_value"))
    owned = booked.filter("user_id IS NOT NULL").select("user_id", "trip_id").distinct().join(valued, "trip_id")
    sums = owned.groupBy("user_id").agg(
        F.count("*").alias("trips"), F.count_if("cancelled").alias("cancelled_trips"),
        *(F.coalesce(F.sum(f"{kind}_value"), F.lit(0.0)).alias(f"{kind}_value_usd") for kind in ("flight", "hotel")))
    return sums.withColumn("total_value_usd", F.col("flight_value_usd") + F.col("hotel_value_usd"))


def perk_uplift(campaign: DataFrame, campaign_perks: DataFrame) -> DataFrame:
    """Sign-ups and revenue of the customers offered each perk, against the whole control group."""
    customers = campaign.dropDuplicates(["user_id"])
    offered = campaign_perks.select("user_id", name_key("perk").alias("perk")).filter("perk != ''").distinct()
    treated = customers.filter("arm = 'treatment'").join(offered, "user_id", "left").withColumn(
        "perk", F.coalesce("perk", F.lit(UNRECORDED)))

    def rates(prefix: str = "") -> list[Column]:
        return [F.try_divide(F.count_if("perk_signed_up").cast("double"), F.count("perk_signed_up")).alias(f"{prefix}signup_rate"),
                F.try_divide(F.coalesce(F.sum("revenue_usd"), F.lit(0.0)), F.count("*")).alias(f"{prefix}revenue_per_user_usd")]

    control = customers.filter("arm = 'control'").agg(*rates("control_"))
    perks = treated.groupBy("perk").agg(F.count("*").alias("users"), *rates())
    return perks.crossJoin(F.broadcast(control)).select(
        "perk", "users", "signup_rate", "control_signup_rate",
        (F.col("signup_rate") - F.col("control_signup_rate")).alias("signup_lift"),
        "revenue_per_user_usd", "control_revenue_per_user_usd",
        (F.col("revenue_per_user_usd") - F.col("control_revenue_per_user_usd")).alias("revenue_lift_usd"))
