"""Staging: clean and deduplicate raw invoice lines into one row per sale, and report on the excluded rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    lit,
    octet_length,
    size,
    struct,
    substring_index,
    when,
)

from orderlens.functions.lines import (
    row_hash_input,
    timestamp_from_hash_input,
    has_amount_overflow,
    is_sale,
    line_revenue,
    quarantine_reason,
    rejection_reason,
    row_hash,
)
from orderlens.functions.text import normalize_text
from orderlens.functions.times import (
    timestamp_ntz_literal,
    minute_number,
    format_to_minute,
)
from orderlens.operators.frames import (
    first_per_key,
    fits_one_task,
    repartition_small_input,
)
from orderlens.operators.slices import LINE_SLICE, SliceLayout, get_slice_key
from orderlens.schemas import (
    WAREHOUSE_PRICE,
    WAREHOUSE_REVENUE,
    SOURCE_COLUMNS,
    STAGED_LINE_SCHEMA,
    TEXT_COLUMNS,
)

_NON_TIMESTAMP_COLUMNS = tuple(name for name in SOURCE_COLUMNS if name != "invoicedate")
_PACKED_COLUMN = "_texts"
# Fields shared by all lines of an invoice are adjacent for better compression.
_PACKED_TEXT_FIELDS = ("invoiceno", "country", "stockcode", "description")
_PACKED_NON_TEXT_FIELDS = ("unitprice", "quantity", "invoicedate", "customerid")


def is_at_or_after_watermark(watermark: datetime | None) -> Column:
    """Return a predicate for lines at or after the watermark. All lines match if there is no watermark."""
    return (
        lit(True)
        if watermark is None
        else col("invoicedate") >= timestamp_ntz_literal(watermark)
    )


def normalize_and_hash_lines(raw_df: DataFrame, separator: str = "") -> DataFrame:
    """Normalize the text columns and add ``revenue`` and ``row_hash``."""
    return _with_hash(_with_revenue(_normalize_text_columns(raw_df)), separator)


def _normalize_text_columns(raw_df: DataFrame) -> DataFrame:
    return repartition_small_input(raw_df).withColumns(
        {name: normalize_text(col(name)) for name in TEXT_COLUMNS}
    )


def _with_revenue(lines: DataFrame) -> DataFrame:
    return lines.withColumn("revenue", line_revenue())


def _with_hash(normalized_df: DataFrame, separator: str) -> DataFrame:
    return normalized_df.withColumn("row_hash", row_hash(separator))


def build_dedup_key(hashed_df: DataFrame, separator: str = "") -> list[Column | str]:
    """Return the deduplication key. Sorting sliced lines by it within partitions also puts them in time order."""
    return (
        [minute_number(timestamp_from_hash_input(separator)), "row_hash", LINE_SLICE]
        if get_slice_key(hashed_df)
        else ["row_hash"]
    )


def deduplicate_lines(
    hashed_df: DataFrame, per: Sequence[str] = (), separator: str = ""
) -> DataFrame:
    """Keep the earliest line per ``row_hash`` in each ``per`` group, breaking ties by the smallest source values."""
    keys = [*build_dedup_key(hashed_df, separator), *per]
    return first_per_key(
        hashed_df, keys, [asc_nulls_last("invoicedate"), *_NON_TIMESTAMP_COLUMNS]
    )


def stage_lines(
    raw_df: DataFrame,
    per: Sequence[str] = (),
    keep: Column | None = None,
    separator: str = "",
    with_slice: bool = False,
) -> DataFrame:
    """Filter raw lines to sales, then normalize, hash and deduplicate them and add ``revenue``.

    ``keep`` overrides the default sales filter and is evaluated on the raw values. Columns named in
    ``per`` are retained, and deduplication runs separately within each group they define.

    A large input is eagerly counted by day and partitioned into :mod:`slices <orderlens.operators.slices>`
    before it is hashed or sorted. ``with_slice`` then retains the slice column so later steps can avoid a shuffle.
    """
    sales = raw_df.filter(is_sale() if keep is None else keep).select(
        *SOURCE_COLUMNS, *per
    )
    lines = (
        _normalize_text_columns(sales)
        if fits_one_task(sales)
        else _partition_into_slices(sales, per, separator)
    )
    staged_df = _with_revenue(
        deduplicate_lines(_with_hash(lines, separator), per, separator)
    )
    return staged_df.select(
        *STAGED_LINE_SCHEMA.names,
        *per,
        *(get_slice_key(staged_df) if with_slice else []),
    )


def _partition_into_slices(
    sales: DataFrame, per: Sequence[str], separator: str
) -> DataFrame:
    """Normalize sales and partition them into slices, first dropping duplicates that could skew a slice."""
    layout = SliceLayout.of(sales)
    duplicates, lines = layout.split_off_copies(
        _normalize_text_columns(sales), row_hash_input(separator)
    )
    if duplicates is not None:
        deduplicated_df = deduplicate_lines(
            _with_hash(_without_repeats(duplicates, per), separator), per
        )
        lines = lines.unionByName(deduplicated_df.select(*lines.columns))
    return _unpack_text_columns(
        layout.cut(
            _pack_text_columns(lines, per),
            timestamp_from_hash_input(separator),
            row_hash_input(separator),
        )
    )


def _without_repeats(normalized_df: DataFrame, per: Sequence[str]) -> DataFrame:
    """Keep the earliest of lines that are identical apart from the seconds of their timestamp.

    Uses an aggregation so a task holds one row per group; a sort would buffer every duplicate.
    """
    invoice_time = col("invoicedate")
    earliest_df = normalized_df.groupBy(
        *_NON_TIMESTAMP_COLUMNS, *per, format_to_minute(invoice_time)
    ).agg(F.min(invoice_time).alias("invoicedate"))
    return earliest_df.select(*normalized_df.columns)


def _pack_text_columns(normalized_df: DataFrame, per: Sequence[str]) -> DataFrame:
    """Add the text columns as one tab-delimited value to avoid shuffling per-column offsets and padding.

    Normalized text never contains a tab.
    """
    return normalized_df.select(
        concat_ws("\t", *_PACKED_TEXT_FIELDS).alias(_PACKED_COLUMN),
        *_PACKED_NON_TEXT_FIELDS,
        *per,
        *TEXT_COLUMNS,
    )


def _unpack_text_columns(packed_df: DataFrame) -> DataFrame:
    """Rebuild the text columns from the packed value so that Spark prunes the originals before the shuffle."""
    prefixes = {
        name: substring_index(_PACKED_COLUMN, "\t", position)
        for position, name in enumerate(_PACKED_TEXT_FIELDS, 1)
    }
    return packed_df.withColumns(
        {name: substring_index(prefix, "\t", -1) for name, prefix in prefixes.items()}
    ).drop(_PACKED_COLUMN)


def conform_lines(staged_df: DataFrame) -> DataFrame:
    """Return the staged lines that fit the warehouse schema, with amounts rounded half away from zero."""
    return staged_df.filter(quarantine_reason().isNull()).withColumns(
        {
            "unitprice": col("unitprice").try_cast(WAREHOUSE_PRICE),
            "revenue": col("revenue").try_cast(WAREHOUSE_REVENUE),
        }
    )


def quarantined_lines(staged_df: DataFrame) -> DataFrame:
    """Return the staged lines that :func:`conform_lines` excludes, with the ``reason``."""
    # Unlike a filter on the reason, plain comparisons let Spark skip cached batches using min/max statistics.
    return staged_df.filter(
        col("invoicedate").isNull() | has_amount_overflow()
    ).withColumn("reason", quarantine_reason())


def get_rejected_lines(raw_df: DataFrame) -> DataFrame:
    """Return the raw lines that are not sales, unmodified, with the first failed rule as ``reason``."""
    return raw_df.filter(~is_sale()).withColumn("reason", rejection_reason())


def find_duplicate_groups(raw_df: DataFrame) -> DataFrame:
    """Return each ``row_hash`` shared by multiple sales. ``variants`` above 1 means distinct lines collided."""
    sales = normalize_and_hash_lines(raw_df.filter(is_sale()))
    # Lines with the same hash concatenate to the same string, so field lengths are enough to tell their text apart.
    variant = struct(
        *map(octet_length, TEXT_COLUMNS), "quantity", "unitprice", "customerid"
    )
    # The collected sets grow with the number of batches and possible field splits, not with the duplicate count.
    groups = sales.groupBy("row_hash").agg(
        count("*").alias("copies"),
        size(collect_set("batch_no")).cast("long").alias("batches"),
        F.min("invoicedate").alias("first_time"),
        F.max("invoicedate").alias("last_time"),
        size(collect_set(variant)).cast("long").alias("variants"),
    )
    return groups.filter(col("copies") > 1)


def compute_staging_funnel(
    raw_df: DataFrame, watermark: datetime | None, per: Sequence[str] = ()
) -> DataFrame:
    """Count the lines filtered by the watermark, rejected by staging, removed as duplicates, and staged."""
    in_scope = coalesce(is_at_or_after_watermark(watermark), lit(False))
    flagged_df = normalize_and_hash_lines(
        raw_df.withColumns({"in_scope": in_scope, "is_sale": in_scope & is_sale()})
    )
    counts_by_hash = flagged_df.groupBy(
        *per, when(col("is_sale"), col("row_hash")).alias("sale")
    ).agg(count("*").alias("lines"), count_if("in_scope").alias("in_scope"))
    counts = counts_by_hash.groupBy(*per).agg(
        F.sum("lines").alias("raw_rows"),
        F.sum("in_scope").alias("after_watermark"),
        F.sum(when(col("sale").isNotNull(), col("lines") - 1).otherwise(0)).alias(
            "duplicate_rows"
        ),
        count("sale").alias("staged_rows"),
    )
    return counts.select(
        *per,
        "raw_rows",
        "after_watermark",
        (col("raw_rows") - col("after_watermark")).alias("cut_rows"),
        (col("after_watermark") - col("staged_rows")).alias("rejected_rows"),
        "duplicate_rows",
        "staged_rows",
    )
