"""Exact and approximate daily sales aggregations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    when,
    xxhash64,
)

from orderlens.functions.numbers import money_sum
from orderlens.functions.times import month_start, order_date
from orderlens.operators.warehouse import filter_by_dates

SKETCH_PRECISION = 15
"""HyperLogLog (HLL) precision: 2**15 registers give a 0.6% standard error in at most 32 KB per sketch."""


def _daily_aggregates() -> list[Column]:
    return [
        count_distinct("invoiceno").alias("total_orders"),
        F.sum("quantity").alias("total_quantity"),
        money_sum("revenue").alias("total_revenue"),
    ]


def aggregate_daily_sales(lines: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Aggregate the distinct invoice count, quantity and revenue for each date with sales.

    Lines are pre-aggregated by date and invoice, which distributes a skewed date across all tasks.
    """
    return lines.groupBy(*per, order_date().alias("order_date")).agg(
        *_daily_aggregates()
    )


def recompute_affected_days(stored_lines: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Recompute daily sales for dates with new lines; ``change_kind`` marks each as inserted or updated.

    Each affected date is recomputed from all its lines because distinct invoice counts are not additive.
    """
    affected_dates = new_lines.agg(collect_set(order_date())).first()[0]
    existing_lines = filter_by_dates(stored_lines, affected_dates).select(
        *new_lines.columns, lit(True).alias("is_old")
    )
    change_kind = when(bool_or("is_old"), "updated").otherwise("inserted")
    return (
        existing_lines.unionByName(new_lines.withColumn("is_old", lit(False)))
        .groupBy(order_date().alias("order_date"))
        .agg(*_daily_aggregates(), change_kind.alias("change_kind"))
    )


def estimate_sales_rollup(lines: DataFrame) -> DataFrame:
    """Roll up sales by day and month in a single pass. Sums are exact; order counts are HLL estimates."""
    # Hash the invoice number because HLL sketches ignore empty strings, which are valid invoice numbers here.
    by_day = lines.groupBy(order_date().alias("day")).agg(
        hll_sketch_agg(xxhash64("invoiceno"), SKETCH_PRECISION).alias("invoices"),
        F.sum("quantity").alias("quantity"),
        F.sum("revenue").alias("revenue"),
    )
    periods = by_day.withColumn("month", month_start(col("day"))).unpivot(
        ["invoices", "quantity", "revenue"], ["day", "month"], "grain", "period_start"
    )
    return periods.groupBy("grain", "period_start").agg(
        _estimate_union_cardinality(col("invoices")).alias("total_orders"),
        F.sum("quantity").alias("total_quantity"),
        money_sum("revenue").alias("total_revenue"),
    )


def estimate_window_population(
    lines: DataFrame, window_days: Sequence[int] = (30, 7)
) -> DataFrame:
    """Estimate distinct customers over each rolling window in ``window_days``, for every date with sales.

    Lines are scanned once to build an HLL sketch per date; only the sketches are replicated across windows.
    """
    by_day = lines.groupBy(order_date().alias("day")).agg(
        count("*").alias("lines"),
        hll_sketch_agg("customerid", SKETCH_PRECISION).alias("customers"),
    )
    age_days = col("age")
    windows = (
        by_day.withColumn("age", explode(sequence(lit(0), lit(max(window_days) - 1))))
        .groupBy(date_add("day", age_days).alias("order_date"))
        .agg(
            F.max(when(age_days == 0, col("lines"))).alias("line_count"),
            *(
                _estimate_union_cardinality(
                    when(age_days < days, col("customers"))
                ).alias(f"customers_{days}")
                for days in window_days
            ),
        )
    )
    return windows.filter(col("line_count").isNotNull())


def _estimate_union_cardinality(sketch: Column) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch, allowDifferentLgConfigK=True))
