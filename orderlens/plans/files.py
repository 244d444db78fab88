"""Parsing, validation and change detection for source files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col

from orderlens.jobs.file_load import scan_and_report
from orderlens.jobs.snapshots import SnapshotArchive
from orderlens.operators.alignment import coerce_cells, extra_headers, missing_headers
from orderlens.operators.frames import repartition_small_input
from orderlens.operators.snapshots import (
    compute_file_digests,
    build_manifest,
    get_latest_files,
)
from orderlens.session import scratch_folder
from orderlens.sources.drop_folder import DropFolder, with_content
from orderlens.sources.file_scan import (
    CSV,
    WORKBOOK,
    get_file_extension,
    scan_files,
    scan_headers,
)
from orderlens.sources.parquet import read_table
from orderlens.sources.tables import save_report


def restore_drop_folder(files: DataFrame) -> DropFolder:
    """Restore the given archived files, as originally delivered, into a new drop folder."""
    folder = DropFolder(files.sparkSession, scratch_folder(files.sparkSession, "drop"))
    folder.deliver(files)
    return folder


def _scan_lines_by_extension(
    spark: SparkSession, data_dir: str, extension: str
) -> DataFrame:
    folder = restore_drop_folder(
        read_table(spark, data_dir, "source_files").filter(
            get_file_extension() == extension
        )
    )
    return scan_and_report(
        with_content(folder.listing()), scratch_folder(spark, "scan")
    ).lines


def workbook_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid workbooks into typed lines with their file and row number. Rejected files go to the file log."""
    return _scan_lines_by_extension(spark, data_dir, WORKBOOK)


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid CSV exports into typed lines, using each file's own header."""
    return _scan_lines_by_extension(spark, data_dir, CSV).drop("row_no")


def file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each workbook and CSV export can be ingested and, if not, the rejection reason."""
    file_log = scan_files(
        repartition_small_input(read_table(spark, data_dir, "source_files"))
    ).log
    return file_log.select("file_id", "status", "reason", "landed_rows")


def header_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's headers and its missing and extra columns relative to the source schema."""
    headers = col("names")
    return (
        scan_headers(
            repartition_small_input(read_table(spark, data_dir, "source_files"))
        )
        .toDF("file_id", "names")
        .select(
            "file_id",
            array_join(headers, ",").alias("headers"),
            array_join(missing_headers(headers), ",").alias("missing_columns"),
            array_join(extra_headers(headers), ",").alias("extra_columns"),
        )
    )


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast sheet rows to typed invoice lines and list each row's malformed columns."""
    return coerce_cells(read_table(spark, data_dir, "sheet_rows"))


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the drop folder's manifest: size, content hash and number of identical files."""
    folder = restore_drop_folder(read_table(spark, data_dir, "source_files"))
    return save_report(build_manifest(with_content(folder.listing())), "manifest")


def snapshot_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all files and report, for each, whether it created a snapshot and which snapshot it maps to."""
    archive = SnapshotArchive(spark, scratch_folder(spark, "snapshots"))
    archive.record(
        restore_drop_folder(read_table(spark, data_dir, "source_files")).listing()
    )
    return archive.sightings().select(
        "file_id", "sha256", "is_new", "snapshot_no", "snapshot_file_id"
    )


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest file for each source."""
    files = read_table(spark, data_dir, "source_files")
    return get_latest_files(
        compute_file_digests(files.filter(col("content").isNotNull()))
    )
