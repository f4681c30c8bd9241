"""Declared schemas of the raw tables.

Every column is nullable: the feeds are dirty and the jobs must tolerate a
NULL anywhere.  Times are timestamps without time zone.
"""

from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


NTZ = T.TimestampNTZType()

SESSIONS = _schema(
    ("session_id", T.StringType()),
    ("user_id", T.LongType()),
    ("trip_id", T.StringType()),
    ("session_start", NTZ),
    ("session_end", NTZ),
    ("page_clicks", T.IntegerType()),
    ("flight_discount", T.BooleanType()),
    ("hotel_discount", T.BooleanType()),
    ("flight_discount_amount", T.DoubleType()),
    ("hotel_discount_amount", T.DoubleType()),
    ("flight_booked", T.BooleanType()),
    ("hotel_booked", T.BooleanType()),
    ("cancellation", T.BooleanType()),
)

USERS = _schema(
    ("user_id", T.LongType()),
    ("birthdate", T.DateType()),
    ("gender", T.StringType()),
    ("married", T.BooleanType()),
    ("has_children", T.BooleanType()),
    ("home_country", T.StringType()),
    ("home_city", T.StringType()),
    ("home_airport", T.StringType()),
    ("home_airport_lat", T.DoubleType()),
    ("home_airport_lon", T.DoubleType()),
    ("sign_up_date", T.DateType()),
)

FLIGHTS = _schema(
    ("trip_id", T.StringType()),
    ("origin_airport", T.StringType()),
    ("destination", T.StringType()),
    ("destination_airport", T.StringType()),
    ("seats", T.IntegerType()),
    ("return_flight_booked", T.BooleanType()),
    ("departure_time", NTZ),
    ("return_time", NTZ),
    ("checked_bags", T.IntegerType()),
    ("trip_airline", T.StringType()),
    ("destination_airport_lat", T.DoubleType()),
    ("destination_airport_lon", T.DoubleType()),
    ("base_fare_usd", T.DoubleType()),
)

HOTELS = _schema(
    ("trip_id", T.StringType()),
    ("hotel_name", T.StringType()),
    ("nights", T.IntegerType()),
    ("rooms", T.IntegerType()),
    ("check_in_time", NTZ),
    ("check_out_time", NTZ),
    ("hotel_per_room_usd", T.DoubleType()),
)

CAMPAIGN = _schema(
    ("user_id", T.LongType()),
    ("arm", T.StringType()),
    ("sent_at", NTZ),
    ("email_opened", T.BooleanType()),
    ("perk_signed_up", T.BooleanType()),
    ("revenue_usd", T.DoubleType()),
    ("cost_usd", T.DoubleType()),
)

RAW_SCHEMAS = {
    "sessions": SESSIONS,
    "users": USERS,
    "flights": FLIGHTS,
    "hotels": HOTELS,
    "campaign": CAMPAIGN,
}

# Attributes that enrichment copies onto each session, per source table.
USER_ATTRIBUTES = tuple(f.name for f in USERS.fields if f.name != "user_id")
FLIGHT_ATTRIBUTES = tuple(f.name for f in FLIGHTS.fields if f.name != "trip_id")
HOTEL_ATTRIBUTES = tuple(f.name for f in HOTELS.fields if f.name != "trip_id")
