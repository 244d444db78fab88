"""Load each shop's latest workbook from a drop folder into a shared warehouse."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderlens.jobs.load import LoadOptions, LoadRun
from orderlens.jobs.sales_store import LoadRecord
from orderlens.jobs.snapshots import SnapshotArchive
from orderlens.operators.snapshots import get_latest_files, with_source_key
from orderlens.reporting import log_report
from orderlens.schemas import FILE_LOG_SCHEMA
from orderlens.session import materialize
from orderlens.sources.drop_folder import DropFolder, with_content
from orderlens.sources.file_scan import (
    REFUSED,
    WORKBOOK,
    FileScan,
    get_file_extension,
    scan_files,
)
from orderlens.sources.tables import PartitionedTable

logger = logging.getLogger(__name__)


def open_file_log(spark: SparkSession, storage: str) -> PartitionedTable:
    """Open the log of scanned files, with each file's row count or rejection reason and missing and extra columns."""
    return PartitionedTable(spark, f"{storage}/file_log", FILE_LOG_SCHEMA)


def scan_and_report(files_df: DataFrame, storage: str) -> FileScan:
    """Scan files, append the results to the file log, and warn about rejected files."""
    scan = scan_files(files_df)
    open_file_log(files_df.sparkSession, storage).append(scan.log)
    rejected_df = scan.log.filter(col("status") == REFUSED).select("file_id", "reason")
    log_report(logger, "refused", rejected_df, logging.WARNING)
    return scan


def run_workbook_load(
    spark: SparkSession,
    drop_folder: str,
    storage: str,
    options: LoadOptions = LoadOptions(),
) -> LoadRecord:
    """Snapshot and load the latest workbook for each source.

    If a source's latest workbook is rejected, it contributes no lines; there is no fallback to older files.
    """
    with LoadRun(spark, storage, options) as run:
        files_df = DropFolder(spark, drop_folder).listing()
        workbooks_df = files_df.filter(
            col("size_bytes").isNotNull() & (get_file_extension() == WORKBOOK)
        )
        latest_df = materialize(get_latest_files(with_source_key(workbooks_df)))
        SnapshotArchive(spark, storage).record(latest_df)
        run.write_warehouse(
            run.stage(scan_and_report(with_content(latest_df), storage).lines)
        )
        return run.publish()
