"""Enrichment: one row per session carrying its user's, flight's and hotel's attributes.

Semantics are those of three left equi-joins: a session is repeated once per
matching row on each side (``max(1,u)·max(1,f)·max(1,h)`` rows) and keeps
NULL attributes where nothing matches.  NULL keys match nothing.

Plan shape.  About three quarters of sessions carry no ``trip_id``; in a
shuffled join all of them would hash to one partition.  Those rows therefore
bypass the two trip joins and are unioned back.  The two trip joins share the
``trip_id`` partitioning, so flights and hotels cost one shuffle of the
trip-carrying sessions.  The user join comes last.  One busy account can hold
a large share of all sessions, so accounts above a row threshold are salted:
their sessions spread over several join tasks and their user rows are
repeated once per salt.  When no account crosses the threshold (a small
count decides), the output stays hash-partitioned by ``user_id``, which the
cohort count, the cohort join and the per-user aggregation then reuse
without another exchange.  Join strategies are otherwise left to Catalyst
and adaptive execution, which broadcast a side only when its measured size
is below ``spark.sql.autoBroadcastJoinThreshold``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkfit.functions import skew
from perkfit.sources import schemas

HOTEL_PRICE = "hotel_price_per_room_night_usd"


def joined_columns(sessions: DataFrame) -> list[str]:
    """Output column order: session columns, then user, flight and hotel attributes."""
    hotel = [HOTEL_PRICE if c == "hotel_per_room_usd" else c for c in schemas.HOTEL_ATTRIBUTES]
    return list(sessions.columns) + list(schemas.USER_ATTRIBUTES) + list(schemas.FLIGHT_ATTRIBUTES) + hotel


def enrich_sessions(sessions: DataFrame, users: DataFrame, flights: DataFrame,
                    hotels: DataFrame, hot_rows: int | None = skew.HOT_KEY_ROWS,
                    user_rows: DataFrame | None = None) -> DataFrame:
    """Left-join every session to users (on user_id), flights and hotels (on trip_id).

    Values are copied unchanged: no trimming, case folding or deduplication.
    ``hotel_per_room_usd`` is renamed ``hotel_price_per_room_night_usd``.
    Users with more than ``hot_rows`` sessions are salted so that their rows
    spread over several join tasks (see :mod:`perkfit.functions.skew`);
    ``None`` turns salting off, as a stream must, since it cannot count
    sessions per user before joining.  ``user_rows`` (``user_id, rows``) spares
    that count when the caller has one.
    """
    user_side = users.select("user_id", *schemas.USER_ATTRIBUTES)
    flight_side = flights.select("trip_id", *schemas.FLIGHT_ATTRIBUTES)
    hotel_side = hotels.select(
        "trip_id", *[F.col(c).alias(HOTEL_PRICE) if c == "hotel_per_room_usd" else F.col(c)
                     for c in schemas.HOTEL_ATTRIBUTES])

    with_trip = (sessions.filter(F.col("trip_id").isNotNull())
                 .join(flight_side, "trip_id", "left")
                 .join(hotel_side, "trip_id", "left"))
    trip_attrs = [f for f in flight_side.schema.fields if f.name != "trip_id"] + \
                 [f for f in hotel_side.schema.fields if f.name != "trip_id"]
    without_trip = sessions.filter(F.col("trip_id").isNull()).select(
        "*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in trip_attrs])

    trips = with_trip.unionByName(without_trip)
    if hot_rows is None:
        return trips.join(user_side, "user_id", "left").select(*joined_columns(sessions))
    if user_rows is None:
        user_rows = (sessions.filter(F.col("user_id").isNotNull()).groupBy("user_id")
                     .agg(F.count(F.lit(1)).alias("rows")))
    hot = skew.hot_keys(user_rows, "user_id", "rows", hot_rows)
    if not skew.any_hot(hot):
        return trips.join(user_side, "user_id", "left").select(*joined_columns(sessions))
    left = skew.salt_rows(trips, "user_id", hot, "session_id", "trip_id")
    right = skew.repeat_per_salt(user_side, "user_id", hot)
    return left.join(right, ["user_id", skew.SALT], "left").select(*joined_columns(sessions))
