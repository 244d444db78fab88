"""Strict parsers for cell text. Each returns null for invalid input.

Text is validated with a regex first because Spark's casts are lenient: they accept exponents, tabs and bare years.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import make_dt_interval, substring_index, when
from pyspark.sql.types import DataType

from orderlens.functions.times import timestamp_ntz_literal
from orderlens.schemas import TIMESTAMP_NTZ

_INTEGER_PATTERN = r"\A[+-]?\d+(\.0+)?\z"
_DECIMAL_PATTERN = r"\A[+-]?\d+(\.\d+)?\z"
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d([ T]\d\d:\d\d(:\d\d)?)?\z"

# Excel serial dates count days from this epoch.
EXCEL_EPOCH = datetime(1899, 12, 30)
SECONDS_PER_DAY = 86_400


def parse_integer(text: Column, integer_type: DataType) -> Column:
    """Parse an integer, accepting ``12.0`` but not ``12.5``."""
    return when(
        text.rlike(_INTEGER_PATTERN),
        substring_index(text, ".", 1).try_cast(integer_type),
    )


def parse_decimal(text: Column, decimal_type: DataType) -> Column:
    """Parse a number in plain decimal notation, rounding half away from zero to the type's scale."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast(decimal_type))


def parse_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd``, optionally followed by a space or ``T`` and ``HH:mm`` or ``HH:mm:ss``."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast(TIMESTAMP_NTZ))


def excel_serial_to_timestamp(serial: Column) -> Column:
    """Convert an Excel serial date to a timestamp rounded to the second, or null outside the years 1 to 9999."""
    seconds = F.round(serial * SECONDS_PER_DAY)
    min_offset, max_offset = (
        (bound.replace(microsecond=0) - EXCEL_EPOCH)
        for bound in (datetime.min, datetime.max)
    )
    return when(
        seconds.between(min_offset.total_seconds(), max_offset.total_seconds()),
        timestamp_ntz_literal(EXCEL_EPOCH)
        + make_dt_interval(secs=seconds.cast("long")),
    )
