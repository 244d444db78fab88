"""Date-based partitioning of invoice lines. Each partition, or *slice*, is processed by one task.

All duplicates of a line are colocated in one slice, and each slice covers only a few days. A single
shuffle therefore serves deduplication, the key uniqueness check, the removal of already stored lines
and the write to monthly partitions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    minute,
    pmod,
    unix_date,
    when,
    xxhash64,
)

from orderlens.operators.frames import literal_rows
from orderlens.schemas import INT, record

LINE_SLICE = "_line_slice"
LINES_PER_SLICE = 500_000

_MIN_LINES_PER_SLICE = 20_000
_ESTIMATE_MARGIN = 1.2
_BUCKETS_PER_SLICE = 256
_OVERFLOW_FRACTION = 0.25
_DAY_SLICE_SCHEMA = record(_day=INT, _first_slice=INT, _slices=INT)


def to_epoch_day(time: Column) -> Column:
    """Convert a timestamp to days since the Unix epoch. Nulls map to -1."""
    return coalesce(unix_date(time.cast("date")), lit(-1))


def _collect_daily_counts(
    lines: DataFrame, dedup_key: Column
) -> list[tuple[int, int, int]]:
    """Collect (epoch day, line count, approximate distinct ``dedup_key`` count) tuples, sorted by day."""
    by_day = lines.groupBy(to_epoch_day(col("invoicedate"))).agg(
        F.count("*"), approx_count_distinct(dedup_key)
    )
    return sorted(map(tuple, by_day.collect()))


def _find_skewed_days(days: Sequence[tuple[int, int, int]]) -> list[int]:
    """Return the days whose duplicates may overflow a slice, allowing for an overestimated distinct count."""
    return [
        day
        for day, line_count, distinct_count in days
        if line_count - distinct_count / _ESTIMATE_MARGIN > LINES_PER_SLICE
    ]


@dataclass(frozen=True)
class SliceLayout:
    """An assignment of days to ``count`` slices.

    ``places`` holds an (epoch day, first slice ID, slice count) tuple per day. ``crowded_days`` lists skewed
    days on which duplicates of one line may overflow a slice. Both are bounded by the number of days.
    """

    count: int
    places: Sequence[tuple[int, int, int]]
    crowded_days: Sequence[int]

    @classmethod
    def of(cls, lines: DataFrame) -> SliceLayout:
        """Build a layout from daily line counts. Low-volume days share a slice; high-volume days span several."""
        daily_counts = _collect_daily_counts(
            lines,
            xxhash64(minute("invoicedate"), "customerid", "quantity", "unitprice"),
        )
        lines_per_core = math.ceil(
            sum(line_count for _, line_count, _ in daily_counts)
            / lines.sparkSession.sparkContext.defaultParallelism
        )
        task_waves = max(math.ceil(lines_per_core / LINES_PER_SLICE), 1)
        target_size = min(
            max(math.ceil(lines_per_core / task_waves), _MIN_LINES_PER_SLICE),
            LINES_PER_SLICE,
        )

        assignments, num_slices, free_capacity = [], 0, 0
        for day, line_count, _ in daily_counts:
            span = math.ceil(line_count / target_size)
            if span > 1 or line_count > 2 * free_capacity:
                num_slices = num_slices + span
                free_capacity = span * target_size + (free_capacity if span == 1 else 0)
            assignments.append((day, num_slices - span, span))
            free_capacity = free_capacity - line_count if span == 1 else 0
        return cls(max(num_slices, 1), assignments, _find_skewed_days(daily_counts))

    def split_off_copies(
        self, lines: DataFrame, dedup_key: Column
    ) -> tuple[DataFrame | None, DataFrame]:
        """Return the lines whose duplicates could overflow a slice (or None) and the remaining lines.

        Lines on ``crowded_days`` are counted in small hash buckets of the full ``dedup_key``. Only buckets that
        fill a large fraction of a slice are isolated, so few unrelated lines are included, whatever the daily volume.
        """
        if not self.crowded_days:
            return None, lines
        is_skewed_day = to_epoch_day(col("invoicedate")).isin(*self.crowded_days)
        bucket = when(
            is_skewed_day, pmod(xxhash64(dedup_key), self.count * _BUCKETS_PER_SLICE)
        )
        # The explode blocks predicate pushdown, which would recompute every derived text column at the scan.
        bucketed_lines = lines.withColumn("_lot", explode(array(bucket)))
        bucket_sizes = bucketed_lines.filter(is_skewed_day).groupBy("_lot").count()
        skewed_buckets = [
            row["_lot"]
            for row in bucket_sizes.filter(
                col("count") > _OVERFLOW_FRACTION * LINES_PER_SLICE
            ).collect()
        ]
        if not skewed_buckets:
            return None, lines
        is_skewed_bucket = is_skewed_day & col("_lot").isin(*skewed_buckets)
        return bucketed_lines.filter(is_skewed_bucket).drop(
            "_lot"
        ), bucketed_lines.filter(~is_skewed_bucket).drop("_lot")

    def cut(self, lines: DataFrame, time: Column, dedup_key: Column) -> DataFrame:
        """Add ``LINE_SLICE`` and repartition by it, colocating lines with the same ``time`` and ``dedup_key``."""
        assignments = literal_rows(
            lines.sparkSession,
            _DAY_SLICE_SCHEMA,
            (
                dict(zip(_DAY_SLICE_SCHEMA.names, assignment))
                for assignment in self.places
            ),
        )
        first_slice = coalesce("_first_slice", lit(0))
        span = coalesce("_slices", lit(self.count))
        slice_id = when(span == 1, first_slice).otherwise(
            first_slice + pmod(F.hash(dedup_key), span)
        )
        with_assignments = lines.withColumn("_day", to_epoch_day(time)).join(
            broadcast(assignments), "_day", "left"
        )
        with_slice_id = with_assignments.select(
            *lines.columns, slice_id.alias(LINE_SLICE, metadata={"slices": self.count})
        )
        return with_slice_id.repartitionById(self.count, LINE_SLICE)


def get_slice_key(lines: DataFrame) -> list[str]:
    """Return ``[LINE_SLICE]`` if the column exists, else ``[]``. Grouping by it and ``row_hash`` avoids a shuffle."""
    return [LINE_SLICE] if LINE_SLICE in lines.columns else []


def copartition_with(rows: DataFrame, partitioned_df: DataFrame) -> DataFrame:
    """Repartition ``rows`` by slice ID so that joining them to ``partitioned_df`` does not reshuffle it."""
    return rows.repartitionById(
        partitioned_df.schema[LINE_SLICE].metadata["slices"], LINE_SLICE
    )
