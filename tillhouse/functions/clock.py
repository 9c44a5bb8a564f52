"""Timestamp arithmetic that is independent of the session time zone.

`date_trunc`, `unix_micros` and `timestampdiff` convert to a zoned timestamp first, which shifts
times that fall in a daylight-saving gap. These helpers operate directly on `timestamp_ntz`.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)


def now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_literal(value: date | datetime) -> Column:
    """Build a `timestamp_ntz` literal, treating a date as midnight."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def day_of(time_col: str) -> Column:
    return F.expr(f"CAST({time_col} AS date)")


def month_of(time_col: str) -> Column:
    """Return the first day of the timestamp's month."""
    return F.expr(f"trunc(CAST({time_col} AS date), 'month')")


def month_label(time_col: str) -> Column:
    """Format the timestamp as `YYYY-MM`."""
    return F.expr(f"left(CAST(CAST({time_col} AS date) AS string), 7)")


def hour_of(time_col: str) -> Column:
    """Truncate the timestamp to the hour."""
    midnight = f"CAST(CAST({time_col} AS date) AS timestamp_ntz)"
    return F.expr(f"{midnight} + make_dt_interval(0, hour({time_col}))")


def to_micros(time_col: str) -> Column:
    """Return microseconds since 0001-01-01, for subtracting and bucketing timestamps."""
    return F.expr(
        f"({time_col} - TIMESTAMP_NTZ '0001-01-01') DIV INTERVAL '0.000001' SECOND"
    )


def time_bucket(time_col: str, duration: timedelta) -> Column:
    """Return the index of the tumbling window of size `duration` that contains the timestamp."""
    return F.call_function("div", to_micros(time_col), F.lit(duration // MICROSECOND))
