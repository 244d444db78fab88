"""Selecting, merging and reconciling warehouse lines."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count_if, expr, lit, when

from orderlens.functions.numbers import money_sum
from orderlens.functions.times import month_start, order_date
from orderlens.operators import frames
from orderlens.operators.slices import LINE_SLICE, copartition_with, get_slice_key

_KEY_BYTES = 64

MONTH_COLUMN = "order_month"
"""The first day of a line's month. Partition column of warehouse tables and, optionally, of sources."""


def get_max_invoice_date(lines: DataFrame) -> datetime | None:
    """Return the latest ``invoicedate``. Using it as a literal lets later time filters be pushed down to the scan."""
    return lines.agg(F.max("invoicedate")).first()[0]


def filter_by_time_range(
    lines: DataFrame, start: Column | None = None, end: Column | None = None
) -> DataFrame:
    """Filter lines to ``[start, end)``, pruning month partitions if the input has them."""
    is_partitioned = MONTH_COLUMN in lines.columns
    if start is not None:
        lines = lines.filter(col("invoicedate") >= start)
        lines = (
            lines.filter(col(MONTH_COLUMN) >= month_start(start))
            if is_partitioned
            else lines
        )
    if end is not None:
        lines = lines.filter(col("invoicedate") < end)
        lines = (
            lines.filter(col(MONTH_COLUMN) <= month_start(end))
            if is_partitioned
            else lines
        )
    return lines


def is_in_dates(column: str, dates: Iterable[date]) -> Column:
    """Check whether a date or timestamp falls on one of ``dates``. The IN list is bounded at one entry per day."""
    date_literals = ", ".join(f"DATE '{day.isoformat()}'" for day in sorted(set(dates)))
    return (
        expr(f"CAST({column} AS DATE) IN ({date_literals})")
        if date_literals
        else lit(False)
    )


def filter_by_dates(lines: DataFrame, dates: Collection[date]) -> DataFrame:
    """Filter lines to the given dates, pruning month partitions if the input has them."""
    if MONTH_COLUMN in lines.columns:
        lines = lines.filter(
            is_in_dates(MONTH_COLUMN, (day.replace(day=1) for day in dates))
        )
    return lines.filter(is_in_dates("invoicedate", dates))


def filter_new_lines(
    incoming_df: DataFrame,
    stored_df: DataFrame,
    max_incoming_rows: int,
    keys: Sequence[str] = ("row_hash",),
) -> DataFrame:
    """Return the incoming lines whose key is not stored yet.

    ``max_incoming_rows`` is an upper bound on the row count of ``incoming_df``. Only the key columns are read
    from ``stored_df``. If the incoming keys are small enough, they are broadcast and no stored key is shuffled.
    ``incoming_df`` is then read twice. A large sliced input is also read twice and should be cached: only its
    keys are shuffled, and the full rows keep their partitioning.
    """
    stored_keys = stored_df.select(*keys)
    if max_incoming_rows * _KEY_BYTES <= frames.BROADCAST_LIMIT_BYTES:
        stored_keys = broadcast(
            stored_keys.join(
                broadcast(incoming_df.select(*keys)), list(keys), "left_semi"
            )
        )
    elif get_slice_key(incoming_df):
        join_keys = [*keys, LINE_SLICE]
        matched_keys = incoming_df.select(*join_keys).join(
            stored_keys, list(keys), "left_semi"
        )
        return incoming_df.join(
            copartition_with(matched_keys, incoming_df).hint("shuffle_hash"),
            join_keys,
            "left_anti",
        )
    return incoming_df.join(stored_keys, list(keys), "left_anti")


def reconcile(source_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return, per date, the matched row count and each side's unmatched row count and revenue.

    Lines are joined on ``row_hash``, which is unique on each side. Matches are counted under the stored date.
    """

    def select_with_prefix(lines: DataFrame, prefix: str) -> DataFrame:
        return lines.select(
            "row_hash",
            order_date().alias(f"{prefix}_date"),
            col("revenue").alias(f"{prefix}_revenue"),
        )

    joined_df = select_with_prefix(source_df, "source").join(
        select_with_prefix(stored_df, "stored"), "row_hash", "full"
    )
    source_only = col("stored_date").isNull()
    stored_only = col("source_date").isNull()
    return joined_df.groupBy(
        coalesce("stored_date", "source_date").alias("order_date")
    ).agg(
        count_if(~source_only & ~stored_only).alias("matched_rows"),
        count_if(source_only).alias("source_only_rows"),
        money_sum(when(source_only, col("source_revenue"))).alias(
            "source_only_revenue"
        ),
        count_if(stored_only).alias("stored_only_rows"),
        money_sum(when(stored_only, col("stored_revenue"))).alias(
            "stored_only_revenue"
        ),
    )


def build_append_report(
    incoming_df: DataFrame, inserted_df: DataFrame, stored_df: DataFrame
) -> DataFrame:
    """Return, per month, an append's attempted, inserted and skipped row counts and the resulting stored totals."""

    def tag_with_role(lines: DataFrame, role: str) -> DataFrame:
        return lines.select(
            month_start(col("invoicedate")).alias("month_start"),
            "revenue",
            lit(role).alias("role"),
        )

    def count_rows(role: str) -> Column:
        return count_if(col("role") == role)

    lines = (
        tag_with_role(incoming_df, "offered")
        .union(tag_with_role(inserted_df, "inserted"))
        .union(tag_with_role(stored_df, "stored"))
    )
    return lines.groupBy("month_start").agg(
        count_rows("offered").alias("attempted_rows"),
        count_rows("inserted").alias("inserted_rows"),
        (count_rows("offered") - count_rows("inserted")).alias("skipped_rows"),
        count_rows("stored").alias("stored_rows"),
        money_sum(when(col("role") == "stored", col("revenue"))).alias(
            "stored_revenue"
        ),
    )
