"""Column helpers.

All helpers return built-in Spark expressions, so they run inside
whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

EARTH_RADIUS_KM = 6371.0
SECONDS_PER_DAY = Decimal("86400.0")
# Rounding goes through a decimal with nine places so that the last bits of a
# floating-point sum, which depend on the order rows were added in, cannot
# move a value across a rounding boundary.
_ROUNDING_TYPE = T.DecimalType(38, 9)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_true(col: Column | str) -> Column:
    """True only when ``col`` is true; NULL counts as false."""
    return F.coalesce(_c(col), F.lit(False))


def completed_flight() -> Column:
    """A flight booked in a session that is not a cancellation (NULL flags: false)."""
    return _c("flight_booked") & ~_c("cancellation")


def completed_hotel() -> Column:
    """A hotel booked in a session that is not a cancellation."""
    return _c("hotel_booked") & ~_c("cancellation")


def completed_any() -> Column:
    """Any booking in a session that is not a cancellation."""
    return _c("any_booking") & ~_c("cancellation")


def round_half_up(col: Column | str, places: int) -> Column:
    """Round a double half-up to ``places`` decimals, returning a double."""
    c = _c(col)
    return F.coalesce(F.round(c.try_cast(_ROUNDING_TYPE), places).cast(T.DoubleType()),
                      F.round(c, places))


def rate(numerator: Column, denominator: Column, places: int = 3) -> Column:
    """``numerator / denominator`` rounded half-up; NULL when the denominator is 0."""
    return round_half_up(F.try_divide(numerator.cast("double"), denominator), places)


def mean_if(value: Column | str, predicate: Column, places: int = 2) -> Column:
    """Aggregate: mean of non-NULL ``value`` over rows where ``predicate`` holds."""
    return round_half_up(F.avg(F.when(predicate, _c(value))), places)


def max_if(value: Column | str, predicate: Column) -> Column:
    """Aggregate: largest (or latest) ``value`` over rows where ``predicate`` holds; NULL if none."""
    return F.max(F.when(predicate, _c(value)))


def distinct_if(value: Column | str, predicate: Column) -> Column:
    """Aggregate: exact number of distinct non-NULL ``value`` where ``predicate`` holds; 0 if none.

    Counted as the size of a per-group set, which needs no ``Expand`` and no
    second shuffle; use it for values with a bounded domain per group (such
    as airlines or destinations per customer).
    """
    return F.size(F.collect_set(F.when(predicate, _c(value)))).cast("bigint")


def sum_or_zero(*cols: Column | str) -> Column:
    """Sum of the columns with each NULL taken as 0."""
    out = F.lit(0.0)
    for col in cols:
        out = out + F.coalesce(_c(col), F.lit(0.0))
    return out


def haversine_km(lat1: Column | str, lon1: Column | str, lat2: Column | str,
                 lon2: Column | str) -> Column:
    """Great-circle distance in km between two points given in degrees.

    NULL when any coordinate is NULL.  The inner term is capped at 1 so that
    rounding error near antipodal points cannot push ``asin`` out of range.
    """
    la1, lo1, la2, lo2 = (F.radians(_c(x)) for x in (lat1, lon1, lat2, lon2))
    h = (F.pow(F.sin((la2 - la1) / 2), 2)
         + F.cos(la1) * F.cos(la2) * F.pow(F.sin((lo2 - lo1) / 2), 2))
    root = F.sqrt(h)
    capped = F.when(root > 1.0, F.lit(1.0)).otherwise(root)
    return 2 * EARTH_RADIUS_KM * F.asin(capped)


def duration_days(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end`` over 86400, as decimal(28,7).

    NULL unless both are present and ``end`` is strictly later.
    """
    s, e = _c(start), _c(end)
    seconds = F.unix_timestamp(e) - F.unix_timestamp(s)
    return F.when(e > s, seconds / F.lit(SECONDS_PER_DAY))


def _second_of_day(ts: Column) -> Column:
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.floor(F.second(ts))


def months_between_wallclock(end: Column | str, start: Column | str) -> Column:
    """Fractional months from ``start`` to ``end`` on the wall clock.

    Whole months when both fall on the same day of the month or both on a
    month end; otherwise the remaining days and seconds count in 31-day
    months, rounded to 8 places.  Both sides are read as time-zone-free
    timestamps, so the result never depends on the session time zone (unlike
    ``months_between`` on a zoned timestamp across a daylight-saving switch).
    """
    e = _c(end).cast(T.TimestampNTZType())
    s = _c(start).cast(T.TimestampNTZType())
    months = (F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))
    same_day = F.dayofmonth(e) == F.dayofmonth(s)
    both_month_end = (F.to_date(e) == F.last_day(e)) & (F.to_date(s) == F.last_day(s))
    seconds = ((F.dayofmonth(e) - F.dayofmonth(s)) * 86400
               + _second_of_day(e) - _second_of_day(s))
    fractional = F.round(months.cast("double") + seconds / F.lit(31.0 * 86400), 8)
    return F.when(same_day | both_month_end, months.cast("double")).otherwise(fractional)


def row_hash(columns: list[str]) -> Column:
    """A 64-bit hash of a whole row; a NULL counts with its place, which Spark's own hash skips."""
    return F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])
