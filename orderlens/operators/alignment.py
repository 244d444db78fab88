"""Align source columns to the invoice line schema and parse raw strings into typed values."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    col,
    concat_ws,
    count_if,
    lit,
    trim,
    when,
)
from pyspark.sql.types import StructType

from orderlens.errors import MalformedValueError
from orderlens.functions.parsing import parse_decimal, parse_timestamp, parse_integer
from orderlens.schemas import (
    INT,
    LONG,
    SOURCE_COLUMNS,
    SOURCE_LINE_SCHEMA,
    SOURCE_PRICE,
)
from orderlens.sources.decoding import normalize_header

logger = logging.getLogger(__name__)

_PARSERS = {
    "quantity": lambda text: parse_integer(text, INT),
    "invoicedate": parse_timestamp,
    "unitprice": lambda text: parse_decimal(text, SOURCE_PRICE),
    "customerid": lambda text: parse_integer(text, LONG),
}


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema``, casting them to its types and filling missing columns with nulls."""
    actual_types = {field.name: field.dataType for field in df.schema}
    casts = {
        field.name: (col(field.name) if field.name in actual_types else lit(None)).cast(
            field.dataType
        )
        for field in schema
        if actual_types.get(field.name) != field.dataType
    }
    return df.withColumns(casts).selectExpr(*schema.names)


def column_differences(
    names: Iterable[str], schema: StructType
) -> tuple[tuple[str, ...], tuple[str, ...]]:
    """Return the missing ``schema`` columns and the normalized headers that are unexpected or duplicated."""
    headers = [normalize_header(name) for name in names]
    extra = (
        name
        for index, name in enumerate(headers)
        if name not in schema.names or name in headers[:index]
    )
    return tuple(name for name in schema.names if name not in headers), tuple(extra)


def align_columns(df: DataFrame, schema: StructType = SOURCE_LINE_SCHEMA) -> DataFrame:
    """Match headers to ``schema``, ignoring case and surrounding whitespace and keeping the first of any duplicates."""
    missing, extra = column_differences(df.columns, schema)
    if missing:
        logger.warning("missing columns are filled with nulls: %s", ", ".join(missing))
    if extra:
        logger.info("extra columns are ignored: %s", ", ".join(extra))
    headers = [normalize_header(name) for name in df.columns]
    unique_names = [
        name if headers.index(name) == index else f"_repeat_{index}"
        for index, name in enumerate(headers)
    ]
    return conform_to_schema(df.toDF(*unique_names), schema)


def missing_headers(headers: Column) -> Column:
    """Return the source columns missing from an array of normalized headers, in source order."""
    return array_except(lit(list(SOURCE_COLUMNS)), headers)


def extra_headers(headers: Column) -> Column:
    """Return unexpected headers and duplicates of expected headers, in file order."""
    return F.filter(
        headers,
        lambda name, index: ~name.isin(*SOURCE_COLUMNS)
        | (array_position(headers, name) <= index),
    )


def coerce_cells(raw_df: DataFrame, strict: bool = False) -> DataFrame:
    """Parse the four non-string source columns and list those that fail in ``malformed_columns``.

    Blank values become null and are valid; malformed values become null and are listed. With ``strict``,
    any malformed value raises :class:`MalformedValueError` instead.
    """
    trimmed_cols = {name: trim(name) for name in _PARSERS}
    parsed_df = raw_df.withColumns(
        {f"_{name}": parse(trimmed_cols[name]) for name, parse in _PARSERS.items()}
    )
    parse_failures = (
        when((text != "") & col(f"_{name}").isNull(), name)
        for name, text in trimmed_cols.items()
    )
    typed_df = parsed_df.select(
        *(
            col(f"_{name}").alias(name) if name in _PARSERS else name
            for name in raw_df.columns
        ),
        concat_ws(",", *parse_failures).alias("malformed_columns"),
    )
    if strict:
        _raise_if_malformed(typed_df)
    return typed_df


def _raise_if_malformed(typed_df: DataFrame) -> None:
    counts_df = typed_df.agg(
        *(
            count_if(col("malformed_columns").contains(name)).alias(name)
            for name in _PARSERS
        )
    )
    if errors := [
        f"{name} ({count})"
        for name, count in counts_df.first().asDict().items()
        if count
    ]:
        raise MalformedValueError(f"malformed values in {', '.join(errors)}")
