"""Streaming file ingestion: write lines from valid files to the landing table and log every file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from orderlens.schemas import FILE_LOG_SCHEMA, INT, LONG, SOURCE_LINE_SCHEMA, record
from orderlens.session import materialize
from orderlens.sources.drop_folder import DropFolder, with_content
from orderlens.sources.file_scan import (
    CSV,
    IGNORED,
    WORKBOOK,
    get_file_extension,
    scan_files,
)
from orderlens.sources.tables import PartitionedTable
from orderlens.streaming.runner import TriggerOptions, start_stream


class FileIngestion:
    """Ingests files idempotently by writing each micro-batch as one part of the landing table and of the log."""

    def __init__(self, spark: SparkSession, storage: str):
        self._spark = spark
        self._storage = storage
        self._lines = PartitionedTable(
            spark,
            f"{storage}/intake_lines",
            record(SOURCE_LINE_SCHEMA, file_id=LONG, row_no=INT),
        )
        self._log = PartitionedTable(spark, f"{storage}/intake_log", FILE_LOG_SCHEMA)

    def start(
        self, drop_folder: str, pace: TriggerOptions = TriggerOptions()
    ) -> StreamingQuery:
        """Watch a drop folder, resuming from the checkpoint. Rejected files do not stop the stream."""
        folder = DropFolder(self._spark, drop_folder)
        if folder.has_receipts():
            return start_stream(
                folder.arrivals(pace.files_per_trigger),
                self._land,
                self._storage,
                "intake",
                pace,
            )

        # Spark's file source tracks files by path and would miss overwrites. For a folder without receipts,
        # list the files on every trigger and ingest those that are not yet in the log.
        def poll(_: DataFrame, batch_id: int) -> None:
            processed_files = self._log.read(
                part for part in self._log.parts() if part != batch_id
            )
            new_files = materialize(
                folder.listing().join(processed_files, "file_id", "left_anti")
            )
            if not new_files.isEmpty():
                self._land(new_files, batch_id)

        rate_stream = (
            self._spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        return start_stream(rate_stream, poll, self._storage, "intake", pace)

    def lines(self) -> DataFrame:
        """Return the typed lines from all ingested files."""
        return self._lines.read(self._log.parts())

    def log(self) -> DataFrame:
        """Return one row per received file with its status: landed, rejected with a reason, or ignored."""
        return self._log.read()

    def _land(self, new_files: DataFrame, batch_id: int) -> None:
        is_supported = get_file_extension().isin(WORKBOOK, CSV)
        scan = scan_files(with_content(new_files.filter(is_supported), lenient=True))
        ignored_files = new_files.filter(~is_supported).select(
            "file_id", lit(IGNORED).alias("status"), lit(0).alias("landed_rows")
        )
        self._lines.put(scan.lines, batch_id)
        self._log.put(
            scan.log.unionByName(ignored_files, allowMissingColumns=True), batch_id
        )
