"""Streaming aggregations materialized as incrementally updated tables.

Running aggregates are held in Spark's state store, and each micro-batch upserts only the keys it
changed. There is no watermark, so input may arrive out of order and late data is never dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from orderlens.functions.numbers import money_sum
from orderlens.functions.scores import is_probability, segment
from orderlens.functions.times import order_date
from orderlens.operators.drift import compare_runs, triggers_drift_flag
from orderlens.operators.frames import literal_rows, estimate_task_count
from orderlens.operators.ledger import get_latest_events
from orderlens.operators.profile import compute_moments
from orderlens.operators.quality import count_violations
from orderlens.schemas import (
    ARCHIVED_FEATURES_SCHEMA,
    DELIVERED_LINE_SCHEMA,
    LOAD_EVENT_SCHEMA,
    SCORE_SCHEMA,
    WAREHOUSE_LINE_SCHEMA,
)
from orderlens.session import override_sql_conf
from orderlens.settings import DRIFT_THRESHOLD_PCT
from orderlens.sources.tables import UpsertTable
from orderlens.streaming.runner import (
    TriggerOptions,
    read_file_stream,
    replay,
    split_randomly,
    start_stream,
)

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class LiveTable:
    """A stored table that holds the result of a streaming ``aggregate``, one row per value of ``keys``."""

    name: str
    input_schema: StructType
    keys: tuple[str, ...]
    aggregate: Callable[[DataFrame], DataFrame]

    def start(
        self,
        spark: SparkSession,
        input_dir: str,
        storage: str,
        pace: TriggerOptions = TriggerOptions(),
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start aggregating new files in ``input_dir``, resuming from the checkpoint.

        ``state_partitions`` defaults to the session's shuffle partition count and cannot change after the first run.
        """
        table = self._table(spark, storage)
        aggregates = self.aggregate(
            read_file_stream(spark, input_dir, self.input_schema, pace)
        )
        with override_sql_conf(
            spark,
            {_SHUFFLE_PARTITIONS_KEY: state_partitions} if state_partitions else {},
        ):
            return start_stream(
                aggregates,
                lambda updates, _: table.upsert(updates),
                storage,
                self.name,
                pace,
            )

    def backfill(self, rows: DataFrame, input_dir: str, storage: str) -> None:
        """Replay stored rows in chunks, using no more state partitions than the data size requires."""
        spark = rows.sparkSession
        num_partitions = min(
            estimate_task_count(rows), int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
        )
        replay(
            split_randomly(rows),
            input_dir,
            lambda: self.start(
                spark, input_dir, storage, state_partitions=num_partitions
            ),
        )

    def read(self, spark: SparkSession, storage: str) -> DataFrame:
        """Read the table as of the last completed micro-batch."""
        return self._table(spark, storage).read()

    def _table(self, spark: SparkSession, storage: str) -> UpsertTable:
        schema = self.aggregate(literal_rows(spark, self.input_schema)).schema
        return UpsertTable(spark, f"{storage}/{self.name}", schema, self.keys)


def _add_order_markers(lines: DataFrame, key: str) -> DataFrame:
    """Append an ``is_order`` marker row the first time an invoice is seen for a key.

    Structured Streaming has no exact distinct count, so callers count the markers instead. Streaming
    deduplication has no map-side combine, so each task deduplicates locally before the shuffle; a very
    large invoice would otherwise cause skew by sending all its lines to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    orders = lines.select(key, "invoiceno")
    order_markers = (
        orders.mapInArrow(deduplicate_batches, orders.schema)
        .dropDuplicates()
        .withColumn("is_order", lit(True))
    )
    return lines.unionByName(order_markers, allowMissingColumns=True)


def _aggregate_daily_sales(lines: DataFrame) -> DataFrame:
    return (
        _add_order_markers(lines.withColumn("order_date", order_date()), "order_date")
        .groupBy("order_date")
        .agg(
            count("is_order").alias("total_orders"),
            F.sum("quantity").alias("total_quantity"),
            money_sum("revenue").alias("total_revenue"),
        )
    )


def _aggregate_customer_lifetime(lines: DataFrame) -> DataFrame:
    customers = (
        _add_order_markers(lines, "customerid")
        .groupBy("customerid")
        .agg(
            F.min("invoicedate").alias("first_time"),
            F.max("invoicedate").alias("last_time"),
            count("is_order").alias("total_orders_count"),
            money_sum("revenue").alias("total_spent_lifetime"),
        )
    )
    avg_order_value = col("total_spent_lifetime").cast("double") / col(
        "total_orders_count"
    )
    return customers.withColumn("avg_order_lifetime", avg_order_value)


def _aggregate_latest_scores(scores: DataFrame) -> DataFrame:
    customers = (
        scores.filter(is_probability(col("probability")))
        .groupBy("customerid")
        .agg(
            F.max("run_id").alias("run_id"),
            max_by("model_id", "run_id").alias("model_id"),
            max_by("probability", "run_id").alias("probability"),
            count("*").alias("times_scored"),
        )
    )
    latest_score_cols = (
        "run_id",
        "model_id",
        "probability",
        segment().alias("segment"),
    )
    return customers.select("customerid", *latest_score_cols, "times_scored")


DAILY_SALES = LiveTable(
    "live_sales_daily", WAREHOUSE_LINE_SCHEMA, ("order_date",), _aggregate_daily_sales
)
"""Orders, quantity and revenue per date. Late-arriving lines update the totals for their order date."""

CUSTOMER_LIFETIME = LiveTable(
    "live_customer_lifetime",
    WAREHOUSE_LINE_SCHEMA,
    ("customerid",),
    _aggregate_customer_lifetime,
)
"""First and last purchase, orders and spending per customer."""

DELIVERY_VIOLATIONS = LiveTable(
    "live_faults",
    DELIVERED_LINE_SCHEMA,
    ("batch_no",),
    partial(count_violations, per=["batch_no"]),
)
"""Counts of invalid and valid raw lines per delivery."""

LOAD_RUNS = LiveTable(
    "live_load_runs", LOAD_EVENT_SCHEMA, ("load_id",), get_latest_events
)
"""The latest event for each load run."""

LATEST_SCORES = LiveTable(
    "live_latest_scores", SCORE_SCHEMA, ("customerid",), _aggregate_latest_scores
)
"""Each customer's latest valid score by run ID, with its segment."""


def build_drift_monitor(
    runs: DataFrame, baselines: DataFrame, threshold: float = DRIFT_THRESHOLD_PCT
) -> LiveTable:
    """Build a live table of feature means and standard deviations per run, flagging drift from its model's baseline."""

    def compute_drift_flags(rows: DataFrame) -> DataFrame:
        return compare_runs(compute_moments(rows, ["run_id"]), runs, baselines).select(
            "run_id",
            "baseline_id",
            "feature_name",
            "value_count",
            "mean_value",
            "std_value",
            triggers_drift_flag("mean", threshold).alias("mean_drift"),
            triggers_drift_flag("std", threshold).alias("std_drift"),
        )

    return LiveTable(
        "live_drift",
        ARCHIVED_FEATURES_SCHEMA,
        ("run_id", "baseline_id"),
        compute_drift_flags,
    )
