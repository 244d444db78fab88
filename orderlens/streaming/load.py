"""Streaming job that loads deliveries of raw lines into the warehouse as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderlens.functions.lines import quarantine_reason
from orderlens.jobs.load import LoadOptions, LoadRun, collect_distinct_numbers
from orderlens.operators.frames import first_per_key, literal_rows
from orderlens.operators.staging import build_dedup_key, stage_lines
from orderlens.schemas import LONG, SOURCE_LINE_SCHEMA, record
from orderlens.sources.filesystem import create_marker, list_dir
from orderlens.sources.tables import PartitionedTable
from orderlens.streaming.runner import TriggerOptions, read_file_stream, start_stream

_RECEIPT_SCHEMA = record(batch_no=LONG)


class Inbox:
    """Landing area for raw lines. Each delivery has its own directory and a small receipt file, written last.

    The stream reads the receipts, so it processes each delivery atomically regardless of its file count.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.deliveries = PartitionedTable(
            spark, f"{path}/deliveries", SOURCE_LINE_SCHEMA
        )
        self.receipts = f"{path}/receipts"

    def deliver(self, lines: DataFrame, batch_no: int) -> None:
        """Write all lines of a delivery, followed by its receipt."""
        self.deliveries.put(lines, batch_no)
        receipt = literal_rows(
            lines.sparkSession, _RECEIPT_SCHEMA, [{"batch_no": batch_no}]
        )
        receipt.write.parquet(self.receipts, mode="append")


def start_load(
    spark: SparkSession,
    inbox_path: str,
    storage: str,
    options: LoadOptions = LoadOptions(),
    pace: TriggerOptions = TriggerOptions(),
) -> StreamingQuery:
    """Append new lines from an :class:`Inbox` to the warehouse in validated, audited load runs.

    Deliveries are loaded in batch number order, even if their receipts are discovered out of order.
    Lines are deduplicated against the warehouse, so the stream needs neither state nor a watermark,
    duplicates are detected however late they arrive, and micro-batch retries are idempotent.
    """
    inbox = Inbox(spark, inbox_path)
    marker_dir = f"{storage}/loaded_deliveries"

    def load_batch(receipts: DataFrame, _: int) -> None:
        received_batches = collect_distinct_numbers(receipts, "batch_no")
        loaded_batches = set(map(int, list_dir(spark, marker_dir)))
        pending_batches = {
            batch_no
            for batch_no in inbox.deliveries.parts()
            if batch_no <= received_batches[-1]
        } - loaded_batches
        lines = inbox.deliveries.read(
            pending_batches.union(received_batches), numbered=True
        )
        with LoadRun(spark, storage, options) as run:
            run.describe_source(lines.count())
            run.write_warehouse(_stage_deliveries(lines))
            run.publish()
        for batch_no in pending_batches:
            create_marker(spark, f"{marker_dir}/{batch_no}")

    return start_stream(
        read_file_stream(spark, inbox.receipts, _RECEIPT_SCHEMA, pace),
        load_batch,
        storage,
        "load",
        pace,
    )


def _stage_deliveries(lines: DataFrame) -> DataFrame:
    """Stage deliveries separately, then keep each line from its earliest delivery, as a sequential load would."""
    staged = stage_lines(lines, per=["part"], with_slice=True).withColumn(
        "reason", quarantine_reason()
    )
    return first_per_key(staged, [*build_dedup_key(staged), "reason"], ["part"]).drop(
        "part", "reason"
    )
