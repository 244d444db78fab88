"""Derive the current state of load runs from their event log.

Events are ordered by ``event_id``, not by timestamp or arrival order, and duplicates have no effect.
All aggregates are partially computed before the shuffle, so a high-volume feed or run causes no skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by, min_by, struct, when

from orderlens.functions.numbers import zero_if_null

RUNNING = "running"
SUCCESS = "success"
FAILED = "failed"
APPEND = "append"
REBUILD = "rebuild"
COMPACT = "compact"

_MARK_COLUMNS = ("watermark_value", "boundary_date", "historical_hash")
_COUNT_COLUMNS = ("rows_in_stg", "rows_loaded_to_dwh", "rows_skipped_in_dwh")


def _if_status(status: str, value: Column | str) -> Column:
    return when(
        col("status") == status, col(value) if isinstance(value, str) else value
    )


def get_latest_events(events: DataFrame) -> DataFrame:
    """Return the event with the highest ``event_id`` for each run. Also supports streaming DataFrames."""
    value_columns = [name for name in events.columns if name != "load_id"]
    latest_event = max_by(struct(*value_columns), "event_id")
    return (
        events.groupBy("load_id")
        .agg(latest_event.alias("last"))
        .select("load_id", "last.*")
    )


def build_run_records(events: DataFrame) -> DataFrame:
    """Build one record per run: status, timestamps, error, and its latest success's resume state and row counts."""
    event_struct = struct(
        "feed_name",
        "status",
        "event_at",
        _if_status(FAILED, "error_message").alias("error_message"),
    )
    runs = events.groupBy("load_id").agg(
        max_by(event_struct, "event_id").alias("last"),
        min_by("event_at", _if_status(RUNNING, "event_id")).alias("started_at"),
        max_by(
            struct(*_MARK_COLUMNS, *_COUNT_COLUMNS), _if_status(SUCCESS, "event_id")
        ).alias("success"),
    )
    return runs.select(
        "load_id",
        "last.feed_name",
        "last.status",
        "started_at",
        when(col("last.status").isin(SUCCESS, FAILED), col("last.event_at")).alias(
            "finished_at"
        ),
        "success.*",
        "last.error_message",
    )


def get_resume_points(events: DataFrame) -> DataFrame:
    """Return the watermark, boundary and hash of each feed's latest successful run, or nulls if it has none."""
    # Structs compare field by field with nulls first, so max picks the latest finish time, then the highest load_id.
    resume_point = struct(
        col("event_at").alias("finished_at"), "load_id", *_MARK_COLUMNS
    )
    latest_events = get_latest_events(
        events.select(
            "event_id", "load_id", "feed_name", "status", "event_at", *_MARK_COLUMNS
        )
    )
    return (
        latest_events.select(
            "feed_name", _if_status(SUCCESS, resume_point).alias("point")
        )
        .unionByName(events.select("feed_name").distinct(), allowMissingColumns=True)
        .groupBy("feed_name")
        .agg(F.max("point").alias("point"))
        .select(
            "feed_name",
            *(f"point.{name}" for name in ("load_id", "finished_at", *_MARK_COLUMNS)),
        )
    )


def summarize_feed_status(latest_events: DataFrame) -> DataFrame:
    """Summarize run counts by status, rows loaded and the high watermark per feed from each run's latest event."""
    return latest_events.groupBy("feed_name").agg(
        count("*").alias("run_count"),
        *(
            count_if(col("status") == status).alias(f"{status}_runs")
            for status in (RUNNING, SUCCESS, FAILED)
        ),
        zero_if_null(F.sum(_if_status(SUCCESS, "rows_loaded_to_dwh"))).alias(
            "rows_loaded"
        ),
        F.max(_if_status(SUCCESS, "watermark_value")).alias("highest_watermark"),
    )
