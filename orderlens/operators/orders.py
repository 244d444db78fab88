"""Order-level aggregations. An order is a customer's lines with the same invoice number.

Lines are filtered before aggregation, so an invoice that spans a time boundary is partially counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from orderlens.functions.times import full_days_between
from orderlens.operators.ordering import (
    add_cumulative_columns,
    add_sort_position,
    latest,
)
from orderlens.operators.periods import Timeline
from orderlens.operators.warehouse import filter_by_time_range
from orderlens.schemas import MONEY_TOTAL


def aggregate_orders_before_cutoff(lines: DataFrame, timeline: Timeline) -> DataFrame:
    """Aggregate each order's value and timestamps over all pre-cutoff history and the feature window.

    The window columns are null for orders with no lines in the window.
    """
    window = timeline.window
    return (
        filter_by_time_range(lines, end=timeline.cutoff)
        .groupBy("customerid", "invoiceno")
        .agg(
            F.sum("revenue").cast(MONEY_TOTAL).alias("lifetime_value"),
            F.min("invoicedate").alias("first_time"),
            F.sum(window.only("revenue")).cast(MONEY_TOTAL).alias("window_value"),
            F.min(window.only("invoicedate")).alias("window_time"),
            F.max("invoicedate").alias("last_time"),
        )
    )


def compute_order_gaps(lines: DataFrame, timeline: Timeline) -> DataFrame:
    """Return each order in the feature window with the customer's previous order and the gap in full days."""
    window_lines = timeline.window.select(lines)
    orders = window_lines.groupBy("customerid", "invoiceno").agg(
        F.min("invoicedate").alias("order_time")
    )
    sorted_orders = add_sort_position(orders, "customerid", "order_time", "invoiceno")
    order_struct = struct(
        col("invoiceno").alias("previous_invoiceno"),
        col("order_time").alias("previous_time"),
    )
    with_previous = add_cumulative_columns(
        sorted_orders, ["customerid"], before=latest(order_struct)
    )
    gap_days = full_days_between(col("before.previous_time"), col("order_time"))
    return with_previous.select(
        "customerid", "invoiceno", "order_time", "before.*", gap_days.alias("gap_days")
    )
