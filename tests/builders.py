"""Small raw tables built from Python rows, with the declared schemas."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from perkfit.sources import schemas
from perkfit.sources.tables import Tables


def ts(text: str | None) -> dt.datetime | None:
    return dt.datetime.fromisoformat(text) if text else None


def day(text: str | None) -> dt.date | None:
    return dt.date.fromisoformat(text) if text else None


def frame(spark: SparkSession, schema, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def session_row(sid, user, trip, start, clicks=1, fd=False, hd=False, fda=None, hda=None,
                fb=False, hb=False, cx=False, end=None):
    return (str(sid), user, trip, ts(start), ts(end), clicks, fd, hd, fda, hda, fb, hb, cx)


def browsing(user: int, first_day: str, days: int, start_id: int) -> list[tuple]:
    """One-click browsing sessions at noon on consecutive days."""
    base = dt.date.fromisoformat(first_day)
    return [session_row(start_id + i, user, None, f"{base + dt.timedelta(days=i)} 12:00:00")
            for i in range(days)]


def tables(spark: SparkSession, sessions: list[tuple], users: list[tuple] = (), flights: list[tuple] = (),
           hotels: list[tuple] = ()) -> Tables:
    return Tables(frame(spark, schemas.SESSIONS, list(sessions)), frame(spark, schemas.USERS, list(users)),
                  frame(spark, schemas.FLIGHTS, list(flights)), frame(spark, schemas.HOTELS, list(hotels)))


def golden_tables(spark: SparkSession) -> Tables:
    """The hand-worked example: user 1 books and cancels, user 2 only browses, user 3 falls short."""
    s = [
        session_row(0, 1, None, "2023-01-04 00:00:00", 99),
        session_row(1, 1, None, "2023-01-04 00:00:01", 1),
        session_row(2, 1, "T1", "2023-01-10 10:00:00", 20, fd=True, fda=0.10, fb=True, hb=True),
        session_row(3, 1, "T2", "2023-01-20 10:00:00", 15, fb=True),
        session_row(4, 1, "T3", "2023-02-01 10:00:00", 10, hd=True, hda=0.20, hb=True),
        session_row(5, 1, "T1", "2023-02-05 10:00:00", 25, fd=True, hd=True, fb=True, hb=True, cx=True),
        session_row(6, 1, None, "2023-02-10 10:00:00", 2, fd=True, fda=0.34),
        session_row(7, 1, None, "2023-02-20 10:00:00", 3),
        session_row(8, 1, None, "2023-03-01 10:00:00", 5),
    ]
    s += browsing(2, "2023-03-08", 8, 100) + browsing(3, "2023-04-01", 7, 200)
    users = [(1, day("1990-03-16"), "F", True, None, "aland", "alpha", "AAA", 0.0, 0.0, day("2022-11-15"))]
    flights = [
        ("T1", "AAA", "east", "EEE", 2, True, ts("2023-02-11 08:00:00"), ts("2023-02-14 20:00:00"), 1, "X",
         0.0, 90.0, 300.0),
        ("T2", "AAA", "north", "NNN", 1, False, ts("2023-02-15 15:00:00"), None, 2, "X", 60.0, 0.0, 100.0),
    ]
    hotels = [
        ("T1", "H1", 3, 1, ts("2023-02-11 15:00:00"), ts("2023-02-14 11:00:00"), 100.0),
        ("T3", "H3", -1, 2, ts("2023-03-02 15:00:00"), ts("2023-03-04 11:00:00"), 150.0),
    ]
    return tables(spark, s, users, flights, hotels)
