"""Reading with declared schemas, writing tables by path or catalog name, literal reference times."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from perkfit.operators import analysis, cohort
from perkfit.sources import schemas
from perkfit.sources.sinks import is_complete, write_table
from perkfit.sources.tables import conform, load_tables, read_table
from tests.compare import data_dir


def test_conform_casts_to_declared_types_and_keeps_extra_columns(spark):
    raw = spark.createDataFrame([("s1", 7, None, dt.datetime(2023, 2, 1), None, 3, True, False, None, None,
                                  True, False, False, "web")],
                                "session_id string, user_id int, trip_id string, session_start timestamp_ntz, "
                                "session_end timestamp_ntz, page_clicks bigint, flight_discount boolean, "
                                "hotel_discount boolean, flight_discount_amount double, hotel_discount_amount double, "
                                "flight_booked boolean, hotel_booked boolean, cancellation boolean, channel string")
    out = conform(raw, schemas.SESSIONS, keep_extra=True)
    assert out.columns == [*schemas.SESSIONS.fieldNames(), "channel"]
    assert out.schema["user_id"].dataType == schemas.SESSIONS["user_id"].dataType
    assert out.schema["page_clicks"].dataType == schemas.SESSIONS["page_clicks"].dataType
    assert conform(raw, schemas.SESSIONS).columns == schemas.SESSIONS.fieldNames()


def test_missing_required_column_is_reported(spark):
    raw = spark.createDataFrame([(1,)], "user_id long")
    with pytest.raises(ValueError, match="birthdate"):
        conform(raw, schemas.USERS)


def test_table_round_trip_by_catalog_name_and_by_path(spark, scratch):
    users = load_tables(spark, data_dir("sf0.001")).users
    write_table(users, "perkfit_users_copy")
    back = read_table(spark, "perkfit_users_copy", schemas.USERS)
    assert back.exceptAll(users).count() == 0 and users.exceptAll(back).count() == 0
    path = write_table(users, os.path.join(scratch, "users"))
    assert is_complete(spark, path)
    assert read_table(spark, path, schemas.USERS).count() == users.count()
    write_table(users.limit(3), path)
    assert spark.read.parquet(path).count() == 3


def test_reference_time_from_a_literal(spark):
    df = spark.range(2).withColumnRenamed("id", "user_id")
    row = cohort.with_reference_time(df, "2023-07-29 23:59:59").first()
    assert row["ref_time"] == dt.datetime(2023, 7, 29, 23, 59, 59)


def test_click_bands_are_configurable(spark):
    rows = [(c, True, False, False) for c in (0, 3, 7, 12)]
    df = spark.createDataFrame(rows, "page_clicks int, any_booking boolean, flight_booked boolean, "
                                     "cancellation boolean")
    out = analysis.click_conversion(df, (("low", 3), ("rest", None)))
    got = {r["click_band"]: (r["band_order"], r["sessions"], r["bookings"]) for r in out.collect()}
    assert got == {"low": (1, 2, 2), "rest": (2, 2, 2)}
    assert out.filter(F.col("booking_rate") != 1.0).count() == 0
