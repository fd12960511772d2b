"""Scalar trip columns built only from Spark built-ins.

Timestamps are zone-less wall-clock values (``TIMESTAMP_NTZ``).  Arithmetic on
them goes through the offset from the NTZ epoch, so no result depends on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT_MIN = -2147483648
_INT_MAX = 2147483647

# Full English weekday names for Spark's dayofweek numbering, 1 = Sunday.
WEEKDAY_NAMES = {
    1: "Sunday",
    2: "Monday",
    3: "Tuesday",
    4: "Wednesday",
    5: "Thursday",
    6: "Friday",
    7: "Saturday",
}

# Rush hours: 07:00-09:59 and 17:00-19:59, every day of the week.
RUSH_HOUR_RANGES = ((7, 9), (17, 19))
WEEKEND_DAYS = (1, 7)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_int(c: Column | str, integral: bool = False) -> Column:
    """Whole-number value as ``int``; null for null, NaN, fractions or overflow.

    ``integral`` says the input is already an integer type, so only the range
    needs checking.
    """
    x = _col(c)
    in_range = (x >= F.lit(_INT_MIN)) & (x <= F.lit(_INT_MAX))
    if integral:
        return F.when(in_range, x.cast("int"))
    return F.when(~F.isnan(x) & in_range & (x % 1 == 0), x.cast("int"))


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to a zone-less timestamp.

    For ``TIMESTAMP_NTZ`` input Spark reads the wall-clock digits as they are,
    so the value never depends on the session time zone; the fraction of a
    second is dropped.
    """
    return F.unix_timestamp(_col(ts))


def trip_duration_seconds(start: Column | str, end: Column | str) -> Column:
    """Difference of the whole epoch seconds of two timestamps, as a long."""
    return (epoch_seconds(end) - epoch_seconds(start)).cast("long")


def trip_duration_minutes(start: Column | str, end: Column | str) -> Column:
    """Trip duration in minutes: whole-second difference divided by 60."""
    return trip_duration_seconds(start, end) / F.lit(60.0)


def pickup_hour(ts: Column | str) -> Column:
    """Hour of day 0-23 of the wall-clock time."""
    return F.hour(_col(ts))


def pickup_day_of_week(ts: Column | str) -> Column:
    """Day of week, 1 for Sunday to 7 for Saturday."""
    return F.dayofweek(_col(ts))


def trip_speed_mph(miles: Column | str, minutes: Column | str) -> Column:
    """Miles per hour, and 0 when the duration is null or not positive."""
    mins = _col(minutes)
    return F.when(mins > 0, _col(miles) / (mins / F.lit(60.0))).otherwise(F.lit(0.0))


def day_name(weekday: Column | str) -> Column:
    """Full English day name for 1-7; null for anything else."""
    pairs = []
    for k, v in WEEKDAY_NAMES.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), _col(weekday))


def is_weekend(weekday: Column | str) -> Column:
    """1 on Sunday or Saturday, else 0 (null included)."""
    return F.when(_col(weekday).isin(*WEEKEND_DAYS), 1).otherwise(0)


def is_rush_hour(hour: Column | str) -> Column:
    """1 in the morning or evening rush, on any day; else 0 (null included)."""
    h = _col(hour)
    cond = None
    for lo, hi in RUSH_HOUR_RANGES:
        part = h.between(lo, hi)
        cond = part if cond is None else (cond | part)
    return F.when(cond, 1).otherwise(0)
