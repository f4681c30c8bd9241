"""Data-quality reports on the raw tables: repeated join keys and dangling references.

Repeated keys multiply joined rows and can lift a customer over the cohort
threshold; dangling references lose attributes.  Both are counted, never
silently repaired.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkfit.functions.columns import row_hash


def key_duplicates(df: DataFrame, table: str, key: str) -> DataFrame:
    """One row: repeated keys, extra rows and keys whose repeated rows differ.

    One grouping by the key alone: rows of a key differ if their hashes do, so whole rows are never shuffled.
    """
    rows = df.filter(F.col(key).isNotNull()).select(key, row_hash(df.columns).alias("_hash"))
    per_key = rows.groupBy(key).agg(F.count(F.lit(1)).alias("rows"), F.min("_hash").alias("least"), F.max("_hash").alias("most"))
    repeated = per_key.filter(F.col("rows") > 1)
    return repeated.agg(
        F.lit(table).alias("table_name"), F.lit(key).alias("key_column"),
        F.count(F.lit(1)).alias("repeated_keys"),
        F.coalesce(F.sum(F.col("rows") - 1), F.lit(0)).cast("bigint").alias("extra_rows"),
        F.count_if(F.col("least") != F.col("most")).alias("conflicting_keys"))


def join_key_duplicates(sessions: DataFrame, users: DataFrame, flights: DataFrame,
                        hotels: DataFrame) -> DataFrame:
    """Repeated keys of sessions.session_id, users.user_id, flights.trip_id and hotels.trip_id."""
    parts = [key_duplicates(sessions, "sessions", "session_id"), key_duplicates(users, "users", "user_id"),
             key_duplicates(flights, "flights", "trip_id"), key_duplicates(hotels, "hotels", "trip_id")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _orphans(name: str, rows: DataFrame) -> DataFrame:
    return rows.agg(F.lit(name).alias("check"), F.count(F.lit(1)).alias("orphans"))


def orphan_keys(sessions: DataFrame, users: DataFrame, flights: DataFrame, hotels: DataFrame) -> DataFrame:
    """Rows whose reference points nowhere, per check (repeats counted).

    Session rows are first counted per key, so the anti-joins see one row per
    user or trip however many sessions a busy account has.
    """
    user_ids = users.select("user_id").distinct()
    trip_ids = flights.select("trip_id").union(hotels.select("trip_id")).distinct()
    per_user = (sessions.filter(F.col("user_id").isNotNull()).groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("rows")))
    per_trip = (sessions.filter(F.col("trip_id").isNotNull()).groupBy("trip_id")
                .agg(F.count(F.lit(1)).alias("rows")))
    session_trips = per_trip.select("trip_id")

    def orphan_rows(name: str, counted: DataFrame) -> DataFrame:
        return counted.agg(F.lit(name).alias("check"),
                           F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("orphans"))

    checks = [
        orphan_rows("session_user", per_user.join(user_ids, "user_id", "left_anti")),
        orphan_rows("session_trip", per_trip.join(trip_ids, "trip_id", "left_anti")),
        _orphans("flight_trip", flights.join(session_trips, "trip_id", "left_anti")),
        _orphans("hotel_trip", hotels.join(session_trips, "trip_id", "left_anti")),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def one_row_per_key(df: DataFrame, key: str) -> DataFrame:
    """One whole row of ``df`` for each ``key``: of differing rows the smallest, column by column, in any row order."""
    return df.groupBy(F.col(key).alias("_key")).agg(F.min(F.struct(*df.columns)).alias("_row")).select("_row.*")


def rows_set_aside(df: DataFrame, kept: DataFrame, key: str) -> DataFrame:
    """The distinct rows of ``df`` that contradict the row ``kept`` for their key."""
    chosen = kept.select(F.col(key).alias("_key"), F.struct(*df.columns).alias("_kept"))
    differs = ~F.struct(*df.columns).eqNullSafe(F.col("_kept"))
    return df.join(chosen, F.col(key).eqNullSafe(F.col("_key"))).filter(differs).select(*df.columns).distinct()
