"""Date and timestamp expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    extract,
    lit,
    make_dt_interval,
    substring_index,
    trunc,
)

from orderlens.schemas import TIMESTAMP_NTZ


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, as stored in run records."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_ntz_literal(timestamp: datetime | None) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal via a string, since ``lit`` would apply the system time zone to a datetime."""
    return lit(None if timestamp is None else timestamp.isoformat()).cast(TIMESTAMP_NTZ)


def day_interval(days: int) -> Column:
    """Return an interval of the given number of 24-hour days."""
    return make_dt_interval(lit(days))


def full_days_between(start: Column, end: Column) -> Column:
    """Count full 24-hour periods between two timestamps: 47 hours is 1, regardless of calendar dates."""
    return extract(lit("DAY"), end - start)


def in_time_range(timestamp: Column, start: Column, end: Column) -> Column:
    """Return whether ``timestamp`` is in the half-open range ``[start, end)``."""
    return (timestamp >= start) & (timestamp < end)


def order_date() -> Column:
    """Return the calendar date of an invoice line."""
    return col("invoicedate").cast("date")


def month_start(timestamp: Column) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(timestamp.cast("date"), "month")


def minute_number(timestamp: Column) -> Column:
    """Return the number of full minutes since 0001-01-01 00:00."""
    return (
        (timestamp - timestamp_ntz_literal(datetime.min))
        .cast("interval minute")
        .cast("long")
    )


def format_to_minute(timestamp: Column) -> Column:
    """Format as ``yyyy-MM-dd HH:mm``. Unlike ``date_format``, this preserves times in a daylight saving gap."""
    return substring_index(timestamp.cast("string"), ":", 2)


def format_to_second(timestamp: Column) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss``, dropping fractional seconds."""
    return substring_index(timestamp.cast("string"), ".", 1)
