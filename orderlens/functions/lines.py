"""Validation, revenue and deduplication expressions for invoice lines."""

from __future__ import annotations

import operator
from datetime import datetime
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    md5,
    regexp_extract,
    regexp_extract_all,
    trim,
    when,
)
from pyspark.sql.types import DecimalType

from orderlens.functions.times import (
    timestamp_ntz_literal,
    format_to_minute,
    format_to_second,
)
from orderlens.schemas import (
    WAREHOUSE_PRICE,
    WAREHOUSE_REVENUE,
    SOURCE_COLUMNS,
    TEXT_COLUMNS,
    TIMESTAMP_NTZ,
)

CANCELLATION_PREFIX = "C"
HISTORY_SEPARATOR = "||"


def rejection_conditions() -> dict[str, Column]:
    """Map each rejection reason for a raw line to its condition, in reporting order. Conditions are never null."""
    invoice = col("invoiceno")
    quantity = col("quantity")
    price = col("unitprice")
    return {
        "no_invoice": invoice.isNull(),
        "cancelled": invoice.isNotNull() & invoice.startswith(CANCELLATION_PREFIX),
        "bad_quantity": quantity.isNull() | (quantity <= 0),
        "no_customer": col("customerid").isNull(),
        "bad_price": price.isNull() | (price <= 0),
    }


def is_sale() -> Column:
    """Return whether a raw line matches none of the rejection conditions."""
    return ~reduce(operator.or_, rejection_conditions().values())


def rejection_reason() -> Column:
    """Return the first matching rejection reason for a raw line, or null if it is valid."""
    return coalesce(
        *(
            when(condition, reason)
            for reason, condition in rejection_conditions().items()
        )
    )


def line_revenue() -> Column:
    """Return quantity times unit price, without rounding."""
    return col("quantity") * col("unitprice")


def has_amount_overflow() -> Column:
    """Return whether a staged line's rounded price or revenue overflows its warehouse decimal type."""
    return _overflows(col("unitprice"), WAREHOUSE_PRICE) | _overflows(
        col("revenue"), WAREHOUSE_REVENUE
    )


def _overflows(amount: Column, target_type: DecimalType) -> Column:
    overflow_threshold = 10 ** (target_type.precision - target_type.scale) - Decimal(
        5
    ).scaleb(-target_type.scale - 1)
    return (amount >= overflow_threshold) | (amount <= -overflow_threshold)


def quarantine_reason() -> Column:
    """Return the quarantine reason for a staged line, or null if it can be loaded into the warehouse."""
    return when(col("invoicedate").isNull(), "undated").when(
        has_amount_overflow(), "oversized"
    )


def row_hash(separator: str = "") -> Column:
    """Return a normalized line's deduplication key: the MD5 of its fields, with the timestamp truncated to the minute.

    Without a separator, invoice 1 with code 23 collides with invoice 12 with code 3. This is the
    default for compatibility with existing warehouse keys; a new warehouse can use a separator.
    """
    return md5(row_hash_input(separator))


def timestamp_from_hash_input(separator: str = "") -> Column:
    """Return a timestamp within the last ``yyyy-MM-dd HH:mm`` found in a line's hash input, or null.

    This is almost always the line's own timestamp. Unlike ``invoicedate``, it is guaranteed to fall
    in the same minute for all lines that share a ``row_hash``.
    """
    invoice_ts = col("invoicedate")
    extracted_ts = regexp_extract(
        row_hash_input(separator), r"(?s)\A.*(\d{4}-\d\d-\d\d \d\d:\d\d)", 1
    ).try_cast(TIMESTAMP_NTZ)
    if ":" in separator:
        return extracted_ts
    use_invoice_ts = invoice_ts.between(
        timestamp_ntz_literal(datetime.min), timestamp_ntz_literal(datetime.max)
    ) & ~col("country").contains(":")
    return when(use_invoice_ts, invoice_ts.cast(TIMESTAMP_NTZ)).otherwise(extracted_ts)


def hash_collision_dates() -> Column:
    """Return the dates, as strings, on which a line from another minute could share this ``row_hash``. Usually null.

    A colliding line has the same hash input, so its minute must appear somewhere in that string.
    """
    extracted_dates = regexp_extract_all(
        row_hash_input(""), lit(r"(\d{4}-\d\d-\d\d)(?= \d\d:\d\d)")
    )
    return when(concat(*TEXT_COLUMNS).rlike(r" \d\d:"), extracted_dates)


def fingerprint_input() -> Column:
    """Serialize a raw line for change detection, dropping only surrounding spaces and fractional seconds."""
    trimmed = {name: trim(name) for name in TEXT_COLUMNS}
    return _concat_fields(
        HISTORY_SEPARATOR,
        trimmed | {"invoicedate": format_to_second(col("invoicedate"))},
    )


def row_hash_input(separator: str) -> Column:
    """Return the concatenated string that ``row_hash`` hashes."""
    return _concat_fields(
        separator, {"invoicedate": format_to_minute(col("invoicedate"))}
    )


def _concat_fields(separator: str, overrides: dict[str, Column]) -> Column:
    fields = (overrides.get(name, col(name)).cast("string") for name in SOURCE_COLUMNS)
    return concat_ws(separator, *(coalesce(field, lit("")) for field in fields))
