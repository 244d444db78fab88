"""Running totals and previous values over ordered groups of any size.

A window function processes each group in a single task. To avoid skew, this module splits rows into
range partitions (*slices*) of roughly equal size, so a large group spans many tasks. Each slice is
scanned independently and then combined with the group's aggregate over the preceding slices::

    sorted_df = add_sort_position(payments, "account", "paid_at")
    add_cumulative_columns(sorted_df, ["account"], balance=total(F.col("amount")), inclusive=True)
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from orderlens.functions.numbers import zero_if_null
from orderlens.session import materialize

SLICE_COLUMN = "_slice"
POSITION = "_position"


@dataclass(frozen=True)
class CumulativeAggregate:
    """An associative aggregate of ``value``: how to compute it per window frame and per slice, and merge results."""

    value: Column
    over_frame: Callable[[Column], Column]
    over_slice: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column) -> CumulativeAggregate:
    """Build a running sum, which is 0 when there are no values."""
    return CumulativeAggregate(
        value,
        F.sum,
        F.sum,
        lambda earlier, later: zero_if_null(earlier) + zero_if_null(later),
    )


def running_max(value: Column) -> CumulativeAggregate:
    """Build a running maximum."""
    return CumulativeAggregate(value, F.max, F.max, greatest)


def latest(value: Column) -> CumulativeAggregate:
    """Build an aggregate that forward-fills the last non-null value."""
    return CumulativeAggregate(
        value,
        lambda column: last(column, ignorenulls=True),
        lambda column: max_by(column, when(column.isNotNull(), col(POSITION))),
        lambda earlier, later: coalesce(later, earlier),
    )


def add_sort_position(df: DataFrame, *order_by: str) -> DataFrame:
    """Add the range partition ID as ``SLICE_COLUMN`` and a ``POSITION`` that increases with ``order_by``.

    ``order_by`` must start with the group keys and should be unique per row, since ties share a slice.
    The result is checkpointed because the range boundaries are sampled and must not be recomputed.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = materialize(
        sorted_df.withColumns(
            {
                SLICE_COLUMN: spark_partition_id(),
                POSITION: monotonically_increasing_id(),
            }
        )
    )
    return indexed_df.withMetadata(
        SLICE_COLUMN, {"slices": indexed_df.rdd.getNumPartitions()}
    )


def is_single_slice(sorted_df: DataFrame) -> bool:
    """Return whether all rows are in a single partition, meaning that no group is split."""
    return sorted_df.schema[SLICE_COLUMN].metadata.get("slices") == 1


def add_cumulative_columns(
    sorted_df: DataFrame,
    keys: Sequence[str],
    *,
    inclusive: bool = False,
    **aggregates: CumulativeAggregate,
) -> DataFrame:
    """Add one column per aggregate over the group's preceding rows, plus the current row if ``inclusive``.

    ``sorted_df`` must come from :func:`add_sort_position`, and each group's rows must be contiguous.
    """
    window_spec = (
        Window.partitionBy(SLICE_COLUMN, *keys)
        .orderBy(POSITION)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    )
    local_values = {
        name: agg.over_frame(agg.value).over(window_spec)
        for name, agg in aggregates.items()
    }
    if is_single_slice(sorted_df):
        return sorted_df.withColumns(
            {
                name: aggregates[name].combine(lit(None), local_value)
                for name, local_value in local_values.items()
            }
        )

    # With no keys, all rows form one group. A literal group key would trigger Spark's warning about moving
    # all data to a single partition, even though only one summary row per slice is moved.
    keyed_df = sorted_df.withColumn(
        "_group", struct(*keys) if keys else col(SLICE_COLUMN) >= 0
    )
    with_offsets = keyed_df.join(
        broadcast(_compute_slice_offsets(keyed_df, aggregates)), SLICE_COLUMN, "left"
    )
    offsets = when(col("_group") == col("_continued"), col("_carry"))
    cumulative_columns = {
        name: aggregates[name].combine(offsets[name], local_value)
        for name, local_value in local_values.items()
    }
    return with_offsets.withColumns(cumulative_columns).drop(
        "_group", "_continued", "_carry"
    )


def _compute_slice_offsets(
    keyed_df: DataFrame, aggregates: dict[str, CumulativeAggregate]
) -> DataFrame:
    """Aggregate each group over its preceding slices.

    Only a slice's first group can continue from an earlier slice, so there is at most one row per slice.
    """
    slice_summaries = keyed_df.groupBy("_group", SLICE_COLUMN).agg(
        *(agg.over_slice(agg.value).alias(name) for name, agg in aggregates.items())
    )
    preceding_slices = (
        Window.partitionBy("_group")
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = struct(
        *(
            agg.over_frame(col(name)).over(preceding_slices).alias(name)
            for name, agg in aggregates.items()
        )
    )
    return (
        slice_summaries.withColumns(
            {
                "_carry": offsets,
                "_earlier_slices": count(SLICE_COLUMN).over(preceding_slices),
            }
        )
        .filter(col("_earlier_slices") > 0)
        .select(SLICE_COLUMN, col("_group").alias("_continued"), "_carry")
    )
