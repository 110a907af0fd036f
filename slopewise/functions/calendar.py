"""Timestamp truncation to UTC days and hours, independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from slopewise.functions.numbers import ColumnOrName

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of ``unix_micros``."""
    return duration // timedelta(microseconds=1)


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        (floor_micros(timestamp, DAY_MICROS) / DAY_MICROS).cast("int")
    )


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_micros(floor_micros(timestamp, HOUR_MICROS))


def floor_micros(timestamp: ColumnOrName, interval_micros: int) -> Column:
    """Round a timestamp down to a multiple of ``interval_micros``, in microseconds since the Unix epoch."""
    micros = F.unix_micros(timestamp)
    return micros - F.pmod(micros, F.lit(interval_micros))
