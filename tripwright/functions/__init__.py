"""Column expressions shared by the operators; all are built-in Spark functions."""

from tripwright.functions.calendar import (
    day_of_week,
    hour_of,
    hour_start,
    instant_wall_clock,
    iso_week,
    iso_week_year,
    micros_wall_clock,
    month_text,
    plus_hours,
    seconds_between,
    to_date_ntz,
    wall_clock_instant,
    wall_clock_micros,
    week_start,
)
from tripwright.functions.money import cents, exact_sum
from tripwright.functions.vendor import vendor_name

__all__ = [
    "cents",
    "day_of_week",
    "exact_sum",
    "hour_of",
    "hour_start",
    "instant_wall_clock",
    "iso_week",
    "iso_week_year",
    "micros_wall_clock",
    "month_text",
    "plus_hours",
    "seconds_between",
    "week_start",
    "to_date_ntz",
    "vendor_name",
    "wall_clock_instant",
    "wall_clock_micros",
]
