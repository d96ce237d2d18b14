"""Calendar columns of wall-clock (timestamp_ntz) times.

All of them work on the stored wall-clock value, so results never depend on
the session time zone: a pickup at 02:30 on a spring clock-change day stays
in hour 2.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_date_ntz(ts: Column | str) -> Column:
    """Calendar date of a wall-clock time."""
    return F.to_date(_col(ts))


def hour_of(ts: Column | str) -> Column:
    """Hour 0-23 of a wall-clock time."""
    return F.hour(_col(ts)).cast("int")


def iso_week(ts: Column | str) -> Column:
    """ISO-8601 week number 1-53 (2023-01-01 is week 52)."""
    return F.weekofyear(_col(ts)).cast("int")


def iso_week_year(ts: Column | str) -> Column:
    """ISO-8601 week-numbering year (2023-01-01 belongs to 2022)."""
    return F.extract(F.lit("YEAROFWEEK"), _col(ts)).cast("int")


def month_text(ts: Column | str) -> Column:
    """The 'YYYY-MM' text of a time, NULL for NULL."""
    return F.date_format(_col(ts), "yyyy-MM")


def day_of_week(ts: Column | str) -> Column:
    """ISO day of week, 1 Monday to 7 Sunday."""
    return (((F.dayofweek(_col(ts)) + 5) % 7) + 1).cast("int")


def hour_start(ts: Column | str) -> Column:
    """The wall-clock time truncated to its hour, as timestamp_ntz.

    Built from the fields rather than with ``date_trunc``, which passes
    through the session time zone and would move times in a skipped hour.
    """
    c = _col(ts)
    return F.make_timestamp_ntz(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0)
    )


def week_start(ts: Column | str) -> Column:
    """Date of the Monday starting the ISO week of a wall-clock time."""
    c = _col(ts)
    return F.date_sub(F.to_date(c), day_of_week(c) - 1)


def wall_clock_micros(ts: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 to a wall-clock time, by its fields alone.

    Spark's own timestamp differences on timestamp_ntz pass through the
    session time zone, which moves times inside a skipped hour; this is
    plain integer arithmetic on date, hour, minute and second.
    """
    c = _col(ts)
    seconds = F.extract(F.lit("SECOND"), c)
    return (
        F.unix_date(F.to_date(c)).cast("long") * F.lit(86_400_000_000)
        + F.hour(c).cast("long") * F.lit(3_600_000_000)
        + F.minute(c).cast("long") * F.lit(60_000_000)
        + (seconds * F.lit(1_000_000)).cast("long")
    )


def micros_wall_clock(micros: Column) -> Column:
    """The wall-clock time (timestamp_ntz) ``micros`` microseconds after 1970-01-01 00:00."""
    days = F.floor(micros / F.lit(86_400_000_000.0)).cast("long")
    rest = micros - days * F.lit(86_400_000_000)
    date = F.date_from_unix_date(days.cast("int"))
    hours = (rest / F.lit(3_600_000_000)).cast("int")
    minutes = ((rest % F.lit(3_600_000_000)) / F.lit(60_000_000)).cast("int")
    seconds = ((rest % F.lit(60_000_000)).cast("decimal(18,0)") / F.lit(1_000_000)).cast("decimal(8,6)")
    return F.make_timestamp_ntz(F.year(date), F.month(date), F.dayofmonth(date), hours, minutes, seconds)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole wall-clock seconds from ``start`` to ``end``, truncated toward zero."""
    diff = wall_clock_micros(end) - wall_clock_micros(start)
    return (diff / F.lit(1_000_000.0)).cast("long")


def plus_hours(ts: Column | str, hours: Column | int) -> Column:
    """A wall-clock time moved by whole hours."""
    h = F.lit(hours) if isinstance(hours, int) else hours
    return micros_wall_clock(wall_clock_micros(ts) + h.cast("long") * F.lit(3_600_000_000))


def wall_clock_instant(ts: Column | str) -> Column:
    """A wall-clock time as the instant (TIMESTAMP) with the same UTC reading.

    Event-time operators (watermarks, windows) need instants. The mapping is
    integer arithmetic on the fields, so it never consults the session time
    zone and keeps every wall-clock hour, including a skipped one.
    """
    return F.timestamp_micros(wall_clock_micros(ts))


def instant_wall_clock(ts: Column | str) -> Column:
    """Inverse of ``wall_clock_instant``: the UTC reading of an instant as timestamp_ntz."""
    return micros_wall_clock(F.unix_micros(_col(ts)))
