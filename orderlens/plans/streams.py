"""Plans that backfill the streaming jobs from stored tables, stopping and resuming each stream partway through."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderlens.jobs.load import collect_distinct_numbers
from orderlens.jobs.sales_store import SalesStore
from orderlens.operators.ledger import summarize_feed_status
from orderlens.plans.models import archive_model
from orderlens.schemas import WAREHOUSE_LINE_SCHEMA
from orderlens.session import scratch_folder
from orderlens.settings import BoostingConfig
from orderlens.sources.drop_folder import DropFolder
from orderlens.sources.models import save_model
from orderlens.sources.parquet import read_table
from orderlens.streaming import live_tables
from orderlens.streaming.intake import FileIngestion
from orderlens.streaming.load import Inbox, start_load
from orderlens.streaming.runner import replay, split_randomly
from orderlens.streaming.scoring import ScoreStream


def _backfill_live_table(
    live_table: live_tables.LiveTable, source: DataFrame
) -> DataFrame:
    spark = source.sparkSession
    storage_dir = scratch_folder(spark, "stream")
    live_table.backfill(source, scratch_folder(spark, "inbox"), storage_dir)
    return live_table.read(spark, storage_dir)


def stream_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw order batches, restarting halfway through, and return the warehouse table."""
    raw_orders = read_table(spark, data_dir, "raw_orders")
    inbox_dir = scratch_folder(spark, "inbox")
    storage_dir = scratch_folder(spark, "stream")
    batch_numbers = collect_distinct_numbers(raw_orders, "batch_no")
    midpoint = len(batch_numbers) // 2
    for batch_group in filter(
        None, (batch_numbers[:midpoint], batch_numbers[midpoint:])
    ):
        for batch_no in batch_group:
            Inbox(spark, inbox_dir).deliver(
                raw_orders.filter(col("batch_no") == batch_no), batch_no
            )
        start_load(spark, inbox_dir, storage_dir).awaitTermination()
    return (
        SalesStore(spark, storage_dir).warehouse().select(*WAREHOUSE_LINE_SCHEMA.names)
    )


def stream_file_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all source files through the drop folder and return the ingestion log."""
    drop_folder = DropFolder(spark, scratch_folder(spark, "drop"))
    ingestion = FileIngestion(spark, scratch_folder(spark, "stream"))
    for files in split_randomly(read_table(spark, data_dir, "source_files"), 2):
        drop_folder.deliver(files)
        ingestion.start(drop_folder.path).awaitTermination()
    return ingestion.log().select(
        "file_id", "status", "landed_rows", "latest_invoicedate"
    )


def stream_sales_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the warehouse lines out of order and return the live daily sales table."""
    return _backfill_live_table(
        live_tables.DAILY_SALES, read_table(spark, data_dir, "orders_clean")
    )


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live table of data quality violation counts per raw batch."""
    return _backfill_live_table(
        live_tables.DELIVERY_VIOLATIONS, read_table(spark, data_dir, "raw_orders")
    )


def stream_customer_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live table of lifetime orders and spend per customer."""
    return _backfill_live_table(
        live_tables.CUSTOMER_LIFETIME, read_table(spark, data_dir, "orders_clean")
    )


def stream_load_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each feed's open, successful and failed runs from the live table of load runs."""
    return summarize_feed_status(
        _backfill_live_table(
            live_tables.LOAD_RUNS, read_table(spark, data_dir, "load_run_events")
        )
    )


def stream_latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live table of each customer's latest score and segment."""
    return _backfill_live_table(
        live_tables.LATEST_SCORES, read_table(spark, data_dir, "customer_scores")
    )


def stream_drift_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live table of feature statistics and drift flags per scoring run."""
    runs = read_table(spark, data_dir, "scoring_runs")
    baselines = read_table(spark, data_dir, "model_baselines")
    return _backfill_live_table(
        live_tables.build_drift_monitor(runs, baselines),
        read_table(spark, data_dir, "archived_features"),
    )


def stream_score_customers(
    spark: SparkSession, data_dir: str, boosting: BoostingConfig = BoostingConfig()
) -> DataFrame:
    """Stream the archived features through a saved model and return the scores."""
    inbox_dir = scratch_folder(spark, "inbox")
    storage_dir = scratch_folder(spark, "stream")
    model, _, _ = archive_model(spark, data_dir, boosting)
    model_path = save_model(spark, model, f"{storage_dir}/models", model_id=1)
    stream = ScoreStream(spark, storage_dir)
    batches = split_randomly(read_table(spark, data_dir, "archived_features"))
    replay(batches, inbox_dir, lambda: stream.start(inbox_dir, model_path))
    return stream.scores()
