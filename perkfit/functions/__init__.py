"""Column expressions shared by the operators: flags, rates, distances, times."""

from perkfit.functions.columns import (
    completed_any,
    completed_flight,
    completed_hotel,
    distinct_if,
    duration_days,
    haversine_km,
    is_true,
    max_if,
    mean_if,
    months_between_wallclock,
    rate,
    round_half_up,
    sum_or_zero,
)

__all__ = [
    "completed_any", "completed_flight", "completed_hotel", "duration_days",
    "distinct_if", "haversine_km", "is_true", "max_if", "mean_if", "months_between_wallclock", "rate",
    "round_half_up", "sum_or_zero",
]
