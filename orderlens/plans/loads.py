"""End-to-end load plans in scratch storage: initial, incremental and restated loads, and failure simulations."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from orderlens.errors import EmptyInputError, QualityGateError
from orderlens.functions.numbers import money_sum, zero_if_null
from orderlens.jobs.file_load import run_workbook_load
from orderlens.jobs.load import (
    LoadOptions,
    LoadRun,
    collect_distinct_numbers,
    replay_deliveries,
    run_load,
)
from orderlens.jobs.sales_store import LoadRecord, SalesStore
from orderlens.jobs.source_loads import SourceStore, run_source_loads
from orderlens.operators.frames import literal_rows
from orderlens.operators.history import apply_revisions
from orderlens.operators.ledger import FAILED, SUCCESS
from orderlens.plans.files import restore_drop_folder
from orderlens.schemas import (
    DAILY_SALES_SCHEMA,
    INT,
    LONG,
    SOURCE_KEY,
    STRING,
    TIMESTAMP_NTZ,
    record,
)
from orderlens.session import scratch_folder
from orderlens.sources.parquet import read_table, table_path

# Tables in the data directory are already archived, so repeated runs can skip the landing step.
_FROM_ARCHIVE = LoadOptions(land=False)

_DELIVERY_RUN_SCHEMA = record(
    batch_no=INT,
    load_mode=STRING,
    raw_rows=LONG,
    staged_rows=LONG,
    inserted_rows=LONG,
    skipped_rows=LONG,
    warehouse_rows=LONG,
    watermark=TIMESTAMP_NTZ,
    boundary=TIMESTAMP_NTZ,
)


def _union_reports(reports: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, reports)


def _build_delivery_run_record(batch_no: int, load: LoadRecord) -> dict[str, object]:
    return {
        "batch_no": batch_no,
        "load_mode": load.load_mode,
        "raw_rows": load.rows_in_source,
        "staged_rows": load.rows_in_stg,
        "inserted_rows": load.rows_loaded_to_dwh,
        "skipped_rows": load.rows_skipped_in_dwh,
        "warehouse_rows": load.warehouse_rows,
        "watermark": load.watermark_value,
        "boundary": load.boundary_date,
    }


def load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial load of the raw orders and return the daily sales table."""
    storage_dir = scratch_folder(spark, "load")
    load = run_load(spark, table_path(data_dir, "raw_orders"), storage_dir)
    return SalesStore(spark, storage_dir).daily(load)


def load_job_from_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each shop's latest workbook and return the daily sales table. Fails if no workbook is valid."""
    storage_dir = scratch_folder(spark, "load")
    run_workbook_load(
        spark,
        restore_drop_folder(read_table(spark, data_dir, "source_files")).path,
        storage_dir,
    )
    return SalesStore(spark, storage_dir).daily()


def load_job_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a load after each batch and return each run's load mode, row counts, watermark and boundary."""
    loads = replay_deliveries(
        read_table(spark, data_dir, "raw_orders"), scratch_folder(spark, "load")
    )
    return literal_rows(
        spark,
        _DELIVERY_RUN_SCHEMA,
        (_build_delivery_run_record(batch_no, load) for batch_no, load in loads),
    )


def load_job_per_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load two feeds (even customer IDs and all other rows) after each batch, using a shared run table."""
    raw_orders = read_table(spark, data_dir, "raw_orders")
    storage_dir = scratch_folder(spark, "load")
    is_even = (col("customerid") % 2).eqNullSafe(0)
    feeds = {"even": raw_orders.filter(is_even), "rest": raw_orders.filter(~is_even)}

    def load_feed(feed: str, batch_no: int) -> dict[str, object]:
        options = replace(
            _FROM_ARCHIVE, feed=feed, run_table=f"{storage_dir}/load_run_events"
        )
        try:
            load = run_load(
                spark,
                feeds[feed].filter(col("batch_no") <= batch_no),
                f"{storage_dir}/{feed}",
                options,
            )
        except EmptyInputError:
            return {"feed_name": feed, "status": FAILED, "batch_no": batch_no}
        return {
            "feed_name": feed,
            "status": SUCCESS,
            **_build_delivery_run_record(batch_no, load),
        }

    runs = (
        load_feed(feed, batch_no)
        for batch_no in collect_distinct_numbers(raw_orders, "batch_no")
        for feed in feeds
    )
    return literal_rows(
        spark, record(_DELIVERY_RUN_SCHEMA, feed_name=STRING, status=STRING), runs
    ).select(
        "feed_name",
        "batch_no",
        "status",
        "load_mode",
        "inserted_rows",
        "warehouse_rows",
        "watermark",
        "boundary",
    )


def load_job_restated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the source, reload it after each invoice revision, and return the published totals per run."""
    original = read_table(spark, data_dir, "raw_orders")
    revisions = read_table(spark, data_dir, "revised_orders")
    storage_dir = scratch_folder(spark, "load")
    revised_sources = (
        apply_revisions(original, revisions.filter(col("revision_no") <= revision_no))
        for revision_no in collect_distinct_numbers(revisions, "revision_no")
    )

    def load_and_summarize(run_no: int, source: DataFrame) -> DataFrame:
        load = run_load(spark, source, storage_dir, _FROM_ARCHIVE)
        return (
            SalesStore(spark, storage_dir)
            .daily(load)
            .agg(
                lit(run_no).alias("run_no"),
                lit(load.load_mode).alias("load_mode"),
                lit(load.rows_loaded_to_dwh).cast(LONG).alias("inserted_rows"),
                lit(load.warehouse_rows).cast(LONG).alias("warehouse_rows"),
                zero_if_null(F.sum("total_quantity")).alias("total_quantity"),
                money_sum("total_revenue").alias("total_revenue"),
            )
        )

    return _union_reports(
        load_and_summarize(run_no, source)
        for run_no, source in enumerate([original, *revised_sources], 1)
    )


def load_job_gate_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a quality gate failure: run a strict rebuild with null invoice dates between two valid loads."""
    raw_orders = read_table(spark, data_dir, "raw_orders")
    dated_orders = raw_orders.filter(col("invoicedate").isNotNull())
    storage_dir = scratch_folder(spark, "load")
    store = SalesStore(spark, storage_dir)

    def load_and_summarize(
        run_no: int, source: DataFrame, force_rebuild: bool = False
    ) -> DataFrame:
        status, null_date_count = SUCCESS, 0
        try:
            run_load(
                spark,
                source,
                storage_dir,
                replace(_FROM_ARCHIVE, strict=True, force_rebuild=force_rebuild),
            )
        except QualityGateError as exc:
            status, null_date_count = FAILED, exc.violations.get("null_invoicedate", 0)
        except EmptyInputError:
            status = FAILED
        last_success = store.ledger.last_success()
        return store.daily(last_success).agg(
            lit(run_no).alias("run_no"),
            lit(status).alias("status"),
            lit(null_date_count).cast(LONG).alias("undated_rows"),
            lit(store.warehouse(last_success).count())
            .cast(LONG)
            .alias("warehouse_rows"),
            count("*").alias("daily_rows"),
            money_sum("total_revenue").alias("total_revenue"),
        )

    return _union_reports(
        [
            load_and_summarize(1, dated_orders),
            load_and_summarize(2, raw_orders, force_rebuild=True),
            load_and_summarize(3, dated_orders),
        ]
    )


def load_job_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash partway through loading the last batch, rerun the load, and return the daily sales table."""
    raw_orders = read_table(spark, data_dir, "raw_orders")
    storage_dir = scratch_folder(spark, "load")
    first_batch_no, last_batch_no = raw_orders.agg(
        F.min("batch_no"), F.max("batch_no")
    ).first()
    if first_batch_no != last_batch_no:
        run_load(
            spark,
            raw_orders.filter(col("batch_no") < last_batch_no),
            storage_dir,
            _FROM_ARCHIVE,
        )

    interrupted_run = LoadRun(spark, storage_dir, _FROM_ARCHIVE)
    interrupted_run.write_warehouse(interrupted_run.stage(raw_orders))

    run_load(spark, raw_orders, storage_dir, _FROM_ARCHIVE)
    return SalesStore(spark, storage_dir).daily()


def _load_source_store(spark: SparkSession, data_dir: str) -> SourceStore:
    storage_dir = scratch_folder(spark, "load")
    run_source_loads(
        spark,
        restore_drop_folder(read_table(spark, data_dir, "source_files")).path,
        storage_dir,
    )
    return SourceStore(spark, storage_dir)


def load_job_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each workbook into its shop's warehouse and return the result of each run."""
    runs = _load_source_store(spark, data_dir).runs()
    return runs.select(
        "file_id", "status", "load_mode", "inserted_rows", "warehouse_rows", "watermark"
    )


def source_sales_by_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each shop's workbooks in order and return the stored daily sales per shop."""
    return (
        _load_source_store(spark, data_dir)
        .daily()
        .select(*SOURCE_KEY, *DAILY_SALES_SCHEMA.names)
    )
