"""Time ranges for feature and label windows."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    when,
)

from orderlens.functions.numbers import money_sum, zero_if_null
from orderlens.functions.times import day_interval, timestamp_ntz_literal, in_time_range
from orderlens.operators.frames import literal_column
from orderlens.operators.warehouse import get_max_invoice_date, filter_by_time_range
from orderlens.schemas import STRING
from orderlens.settings import WindowConfig


@dataclass(frozen=True, eq=False)
class Period:
    """A half-open time range, ``[start, end)``."""

    start: Column
    end: Column

    @cached_property
    def holds_line(self) -> Column:
        """Whether a line's ``invoicedate`` falls within the period."""
        return in_time_range(col("invoicedate"), self.start, self.end)

    def only(self, column_name: str) -> Column:
        """Return the column's value for lines in the period, and null otherwise."""
        return when(self.holds_line, col(column_name))

    def select(self, lines: DataFrame) -> DataFrame:
        """Filter ``lines`` to the period."""
        return filter_by_time_range(lines, self.start, self.end)


def get_enclosing_period(*periods: Period) -> Period:
    """Return the shortest period that contains all the given periods."""
    return Period(
        array_min(array([period.start for period in periods])),
        array_max(array([period.end for period in periods])),
    )


@dataclass(frozen=True)
class Timeline:
    """Windows relative to an anchor timestamp. An empty warehouse has no anchor, so all its periods are empty."""

    anchor: datetime | None
    windows: WindowConfig

    @classmethod
    def of(cls, lines: DataFrame, windows: WindowConfig) -> Timeline:
        """Anchor the windows at the latest invoice date in ``lines``, independent of wall-clock time."""
        return cls(get_max_invoice_date(lines), windows)

    def shifted(self, shift_days: int) -> Timeline:
        """Return a timeline with the same anchor and the windows shifted back by ``shift_days``."""
        return Timeline(self.anchor, self.windows.shifted(shift_days))

    def _back(self, days: int) -> Column:
        return timestamp_ntz_literal(self.anchor) - day_interval(days)

    @cached_property
    def cutoff(self) -> Column:
        """The feature cutoff. Lines at or after this time must not affect any feature."""
        return self._back(self.windows.f_end)

    @cached_property
    def recency_origin(self) -> Column:
        """The reference timestamp for ``days_since_last_order``."""
        return (
            self.cutoff
            if self.windows.recency_from == "cutoff"
            else timestamp_ntz_literal(self.anchor)
        )

    @cached_property
    def window(self) -> Period:
        """The feature window."""
        return Period(self._back(self.windows.f_start), self.cutoff)

    @cached_property
    def recent(self) -> Period:
        """The last ``recent_days`` days before the cutoff, not clipped to the feature window."""
        return Period(
            self._back(self.windows.f_end + self.windows.recent_days), self.cutoff
        )

    @cached_property
    def label(self) -> Period:
        """The label window, in which a purchase marks the customer as a repeat buyer."""
        return Period(self._back(self.windows.t_start), self._back(self.windows.t_end))


def compute_period_coverage(
    lines: DataFrame, periods: Mapping[str, Period]
) -> DataFrame:
    """Return the bounds, revenue, and line, customer and order counts per period, including empty periods."""
    window_names = array_compact(
        array([when(period.holds_line, name) for name, period in periods.items()])
    )
    customer_totals = (
        get_enclosing_period(*periods.values())
        .select(lines)
        .withColumn("window_name", explode(window_names))
        .groupBy("window_name", "customerid")
        .agg(
            count("*").alias("lines"),
            count_distinct("invoiceno").alias("orders"),
            F.sum("revenue").alias("revenue"),
        )
    )
    placeholders = literal_column(lines.sparkSession, "window_name", STRING, periods)
    window_name = col("window_name")
    return (
        customer_totals.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("window_name")
        .agg(
            coalesce(
                *(
                    when(window_name == name, period.start)
                    for name, period in periods.items()
                )
            ).alias("window_start"),
            coalesce(
                *(
                    when(window_name == name, period.end)
                    for name, period in periods.items()
                )
            ).alias("window_end"),
            zero_if_null(F.sum("lines")).alias("line_count"),
            count("customerid").alias("customers"),
            zero_if_null(F.sum("orders")).alias("order_count"),
            money_sum("revenue").alias("total_revenue"),
        )
    )
