"""Customer features and the repeat purchase label.

A single customer can account for a large share of all lines. To avoid skew, lines are pre-aggregated
per order and per product before grouping by customer, and per-customer window functions only process
one row per day of the feature window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bool_or,
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    floor,
    greatest,
    inline,
    lag,
    lit,
    struct,
    try_divide,
    try_multiply,
    try_sum,
    when,
)

from orderlens.errors import EmptyInputError
from orderlens.functions.numbers import WIDE_INTEGER, stddev_in_cents, zero_if_null
from orderlens.functions.times import order_date, full_days_between
from orderlens.operators.orders import aggregate_orders_before_cutoff
from orderlens.operators.periods import Timeline, get_enclosing_period
from orderlens.operators.warehouse import filter_by_time_range
from orderlens.schemas import CUSTOMER_FEATURES_SCHEMA, MONEY_TOTAL
from orderlens.settings import WindowConfig

_BITS_PER_WORD = 64


def require_customers(lines: DataFrame, timeline: Timeline) -> None:
    """Raise ``EmptyInputError`` if the feature window has no lines, since the dataset would be empty."""
    if timeline.window.select(lines).isEmpty():
        windows = timeline.windows
        raise EmptyInputError(
            f"no customer has a line {windows.f_start} to {windows.f_end} days before the newest one"
        )


def customer_features(
    lines: DataFrame, timeline: Timeline, rounded: bool = False
) -> DataFrame:
    """Compute the 15 behavioural features for each customer with a line in the feature window.

    The four ratio features are doubles, or use the feature table's decimal types if ``rounded`` is set.
    """
    totals = _aggregate_orders(lines, timeline).join(
        _aggregate_activity(lines, timeline), "customerid"
    )
    ratio_operands = {
        "avg_order_30": (col("total_spent_30"), col("orders_count_30")),
        "avg_days_between_orders": (
            col("gap_days"),
            greatest(col("orders_count_30") - 1, lit(1)),
        ),
        "avg_order_lifetime": (col("total_spent_lifetime"), col("total_orders_count")),
        "order_frequency_ratio": (col("orders_count_7"), col("orders_count_30")),
    }

    def compute_ratio(name: str, numerator: Column, denominator: Column) -> Column:
        if rounded:
            return (numerator.cast(MONEY_TOTAL) / denominator).cast(
                CUSTOMER_FEATURES_SCHEMA[name].dataType
            )
        return numerator.cast("double") / denominator

    stddev_cents = stddev_in_cents(
        col("orders_count_30"),
        _to_cents("total_spent_30"),
        col("squares"),
        col("rough_squares"),
    )
    derived_columns = {
        **{
            name: compute_ratio(name, *operands)
            for name, operands in ratio_operands.items()
        },
        "std_order_value": (stddev_cents / 100).cast(MONEY_TOTAL),
        "days_since_last_order": full_days_between(
            col("last_time"), timeline.recency_origin
        ),
        "customer_lifetime_days": full_days_between(col("first_time"), timeline.cutoff),
    }
    return totals.withColumns(derived_columns).select(*CUSTOMER_FEATURES_SCHEMA.names)


def _to_cents(name: str) -> Column:
    return (col(name) * 100).cast(WIDE_INTEGER)


def _aggregate_orders(lines: DataFrame, timeline: Timeline) -> DataFrame:
    """Aggregate order counts, spend and days between orders for customers with an order in the window.

    Orders on the same date are less than 24 hours apart, so their gap is 0 days. Only the gap from each
    date's last order to the next date's first order counts, which avoids sorting individual orders.
    Orders outside the window are grouped into one extra row with a null date.
    """
    order_cents = _to_cents("window_value")
    daily_totals = (
        aggregate_orders_before_cutoff(lines, timeline)
        .groupBy("customerid", col("window_time").cast("date").alias("date"))
        .agg(
            count("*").alias("orders"),
            count("window_time").alias("window_orders"),
            count_if(col("last_time") >= timeline.recent.start).alias("recent_orders"),
            F.sum("lifetime_value").alias("lifetime_value"),
            F.sum("window_value").alias("window_value"),
            try_sum(try_multiply(order_cents, order_cents)).alias("squares"),
            F.sum(F.pow(order_cents, 2)).alias("rough_squares"),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.min("window_time").alias("first_order"),
            F.max("window_time").alias("last_order"),
        )
    )
    previous_order_time = lag("last_order").over(
        Window.partitionBy("customerid").orderBy("date")
    )
    squares_fit_decimal = F.sum("rough_squares") < 1e37
    customer_totals = (
        daily_totals.withColumn(
            "gap_days", full_days_between(previous_order_time, col("first_order"))
        )
        .groupBy("customerid")
        .agg(
            F.sum("orders").alias("total_orders_count"),
            F.sum("window_orders").alias("orders_count_30"),
            F.sum("recent_orders").alias("orders_count_7"),
            F.sum("lifetime_value").cast(MONEY_TOTAL).alias("total_spent_lifetime"),
            F.sum("window_value").cast(MONEY_TOTAL).alias("total_spent_30"),
            when(squares_fit_decimal, try_sum("squares")).alias("squares"),
            F.sum("rough_squares").alias("rough_squares"),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            zero_if_null(F.sum("gap_days")).alias("gap_days"),
        )
    )
    return customer_totals.filter(col("orders_count_30") > 0)


def _aggregate_activity(lines: DataFrame, timeline: Timeline) -> DataFrame:
    """Count distinct products and active days. Days use a bitmap, so only products need ``count_distinct``."""
    windows = timeline.windows
    max_window_days = max(windows.f_start - windows.f_end, windows.recent_days)
    age_days = datediff(timeline.cutoff.cast("date"), order_date())
    day_bit = call_function("shiftleft", lit(1).cast("long"), age_days % _BITS_PER_WORD)

    def count_active_days(condition: Column) -> Column:
        word_indices = range(max_window_days // _BITS_PER_WORD + 1)
        masks = (
            bit_or(when(condition & (floor(age_days / _BITS_PER_WORD) == i), day_bit))
            for i in word_indices
        )
        return sum(zero_if_null(bit_count(mask)) for mask in masks).cast("long")

    return (
        get_enclosing_period(timeline.window, timeline.recent)
        .select(lines)
        .groupBy("customerid")
        .agg(
            count_distinct(timeline.window.only("stockcode")).alias(
                "unique_products_30"
            ),
            count_active_days(timeline.window.holds_line).alias("active_days_30"),
            count_active_days(timeline.recent.holds_line).alias("active_days_7"),
        )
    )


def lifetime_totals(lines: DataFrame, timeline: Timeline) -> DataFrame:
    """Compute tenure, order count and spend up to the cutoff for all customers, including inactive ones."""
    order_count = count_distinct("invoiceno")
    total_spent = F.sum("revenue").cast(MONEY_TOTAL)
    return (
        filter_by_time_range(lines, end=timeline.cutoff)
        .groupBy("customerid")
        .agg(
            full_days_between(F.min("invoicedate"), timeline.cutoff).alias(
                "customer_lifetime_days"
            ),
            order_count.alias("total_orders_count"),
            total_spent.alias("total_spent_lifetime"),
            (total_spent.cast("double") / order_count).alias("avg_order_lifetime"),
        )
    )


def with_label(customers: DataFrame, lines: DataFrame, timeline: Timeline) -> DataFrame:
    """Add ``target``: 1 if the customer has any line in the label period, otherwise 0."""
    buyers = (
        timeline.label.select(lines)
        .select("customerid")
        .distinct()
        .withColumn("target", lit(1))
    )
    return customers.join(buyers, "customerid", "left").withColumn(
        "target", zero_if_null("target")
    )


def model_inputs_by_shift(
    lines: DataFrame, timeline: Timeline, shifts: Sequence[int]
) -> DataFrame:
    """Compute the six model inputs and the label, with one row per window shift and customer.

    All shifts are computed as columns of the same aggregations and unpivoted at the end, so the number
    of scans and shuffles does not grow with the number of shifts.
    """
    timelines = dict(enumerate(timeline.shifted(shift) for shift in shifts))
    order_aggs, customer_aggs = [], []
    for i, shifted in timelines.items():
        order_aggs += [
            F.sum(shifted.window.only("revenue")).alias(f"spent_{i}"),
            F.max(shifted.window.only("invoicedate")).alias(f"last_{i}"),
            bool_or(shifted.label.holds_line).alias(f"bought_{i}"),
        ]
        customer_aggs += [
            F.sum(f"spent_{i}").cast(MONEY_TOTAL).alias(f"spent_{i}"),
            count(f"last_{i}").alias(f"window_orders_{i}"),
            F.max(f"last_{i}").alias(f"last_{i}"),
            count_if(col("first_time") < shifted.cutoff).alias(f"orders_{i}"),
            bool_or(f"bought_{i}").alias(f"bought_{i}"),
        ]
    feature_period = get_enclosing_period(
        *(shifted.window for shifted in timelines.values())
    )
    end_time = get_enclosing_period(
        feature_period, *(shifted.label for shifted in timelines.values())
    ).end
    order_totals = (
        filter_by_time_range(lines, end=end_time)
        .groupBy("customerid", "invoiceno")
        .agg(F.min("invoicedate").alias("first_time"), *order_aggs)
        .groupBy("customerid")
        .agg(F.min("first_time").alias("first_time"), *customer_aggs)
    )
    product_counts = (
        feature_period.select(lines)
        .groupBy("customerid", "stockcode")
        .agg(
            *(
                bool_or(shifted.window.holds_line).alias(f"products_{i}")
                for i, shifted in timelines.items()
            )
        )
        .groupBy("customerid")
        .agg(*(count_if(f"products_{i}").alias(f"products_{i}") for i in timelines))
    )

    def build_input_struct(i: int, shifted: Timeline) -> Column:
        return struct(
            lit(shifts[i]).alias("shift_days"),
            col("customerid"),
            col(f"spent_{i}").alias("total_spent_30"),
            try_divide(col(f"spent_{i}").cast("double"), f"window_orders_{i}").alias(
                "avg_order_30"
            ),
            col(f"products_{i}").alias("unique_products_30"),
            full_days_between(col(f"last_{i}"), shifted.recency_origin).alias(
                "days_since_last_order"
            ),
            full_days_between(col("first_time"), shifted.cutoff).alias(
                "customer_lifetime_days"
            ),
            col(f"orders_{i}").alias("total_orders_count"),
            col(f"bought_{i}").cast("int").alias("target"),
        )

    inputs = order_totals.join(product_counts, "customerid").select(
        inline(array([build_input_struct(*item) for item in timelines.items()]))
    )
    return inputs.filter(col("unique_products_30") > 0)


def model_inputs(lines: DataFrame, timeline: Timeline) -> DataFrame:
    """Compute the label and the six features (out of 15) used for training and scoring."""
    return model_inputs_by_shift(lines, timeline, [0]).drop("shift_days")


def scoring_inputs(lines: DataFrame, timeline: Timeline) -> DataFrame:
    """Compute the six model inputs, skipping lines at or after the cutoff, which only the label needs."""
    return model_inputs(
        filter_by_time_range(lines, end=timeline.cutoff), timeline
    ).drop("target")


def recency_to_cutoff(windows: WindowConfig) -> Column:
    """Convert recency from anchor-relative to cutoff-relative for per-shift inputs built with ``windows``."""
    return col("days_since_last_order") - col("shift_days") - windows.f_end
