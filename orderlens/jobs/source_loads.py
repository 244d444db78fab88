"""Incremental workbook loads for multiple shops, each with its own warehouse and watermarks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, when

from orderlens.operators.frames import first_per_key, prepare_lookup_join
from orderlens.operators.ledger import FAILED, SUCCESS
from orderlens.operators.sales import aggregate_daily_sales
from orderlens.operators.snapshots import with_source_key
from orderlens.operators.source_runs import (
    SOURCE_RUN_SCHEMA,
    SourceLoadResult,
    load_sources,
)
from orderlens.operators.staging import quarantined_lines
from orderlens.schemas import (
    DAILY_SALES_SCHEMA,
    LONG,
    QUARANTINED_LINE_SCHEMA,
    SOURCE_KEY,
    WAREHOUSE_LINE_SCHEMA,
    record,
)
from orderlens.session import materialize
from orderlens.settings import LOOK_BACK_DAYS
from orderlens.sources.drop_folder import DropFolder, with_content
from orderlens.sources.file_scan import LANDED, WORKBOOK, get_file_extension, scan_files
from orderlens.sources.tables import PartitionedTable


class SourceStore:
    """Stores the runs, warehouse lines and daily sales of all sources in shared tables.

    Lines are tagged with a generation. A rebuild starts a new generation, and readers see only the
    generation of each source's latest run. Writing to the runs table commits all other writes.
    """

    def __init__(self, spark: SparkSession, storage: str):
        self._runs = PartitionedTable(
            spark, f"{storage}/source_runs", SOURCE_RUN_SCHEMA
        )
        self._lines = PartitionedTable(
            spark,
            f"{storage}/source_lines",
            record(WAREHOUSE_LINE_SCHEMA, generation=LONG),
        )
        self._daily = PartitionedTable(
            spark,
            f"{storage}/source_sales_daily",
            record(DAILY_SALES_SCHEMA, generation=LONG),
        )
        self._quarantine = PartitionedTable(
            spark,
            f"{storage}/source_quarantine",
            record(QUARANTINED_LINE_SCHEMA, file_id=LONG),
        )

    def runs(self) -> DataFrame:
        """Return the run history of all sources, including error messages for failed runs."""
        return self._runs.read()

    def states(self) -> DataFrame:
        """Return the latest run of each source, which contains its watermarks and fingerprint."""
        return _get_latest_runs(self.runs())

    def warehouse(self) -> DataFrame:
        """Return the current warehouse lines of all sources, with their source key."""
        return self._current(self._lines.read(self._runs.parts()))

    def daily(self) -> DataFrame:
        """Return the current daily sales of all sources, with their source key."""
        versions = self._daily.read(self._runs.parts(), numbered=True)
        return self._current(
            first_per_key(versions, ["generation", "order_date"], [desc("part")]).drop(
                "part"
            )
        )

    def quarantine(self) -> DataFrame:
        """Return the undated and oversized lines quarantined from each file."""
        return self._quarantine.read(self._runs.parts())

    def stored_lines(self, states: DataFrame) -> DataFrame:
        """Return the stored lines for the generations in ``states``."""
        generations = prepare_lookup_join(states.select("generation"))
        return self._lines.read(self._runs.parts()).join(
            generations, "generation", "left_semi"
        )

    def publish(self, load_result: SourceLoadResult) -> None:
        """Write the latest generations' new lines and daily sales and the quarantined lines, then commit the runs."""
        part = self._runs.next_part()
        latest_generations = prepare_lookup_join(
            _get_latest_runs(load_result.runs).select("generation")
        )
        self._lines.put(
            load_result.inserted.join(latest_generations, "generation", "left_semi"),
            part,
        )
        lines = self._lines.read([*self._runs.parts(), part]).join(
            latest_generations, "generation", "left_semi"
        )
        self._daily.put(aggregate_daily_sales(lines, ["generation"]), part)
        self._quarantine.put(quarantined_lines(load_result.staged), part)
        self._runs.put(load_result.runs, part)

    def _current(self, df: DataFrame) -> DataFrame:
        return df.join(
            prepare_lookup_join(self.states().select("generation", *SOURCE_KEY)),
            "generation",
        ).drop("generation")


def _get_latest_runs(runs: DataFrame) -> DataFrame:
    return first_per_key(runs, SOURCE_KEY, [desc("run_no")])


def run_source_loads(
    spark: SparkSession,
    drop_folder: str,
    storage: str,
    look_back_days: int | None = LOOK_BACK_DAYS,
) -> DataFrame:
    """Load every unprocessed workbook and return the resulting runs. No other files are read.

    A rejected workbook is recorded as a failed run for its source. It changes no data and does not block other runs.
    """
    store = SourceStore(spark, storage)
    unprocessed_files = (
        DropFolder(spark, drop_folder)
        .listing()
        .join(store.runs(), "file_id", "left_anti")
    )
    workbooks = unprocessed_files.filter(get_file_extension() == WORKBOOK)
    scan = scan_files(with_content(workbooks))
    file_statuses = scan.log.select(
        "file_id",
        when(col("status") == LANDED, SUCCESS).otherwise(FAILED).alias("status"),
        col("reason").alias("error_message"),
        col("latest_invoicedate").alias("boundary"),
    )
    files = materialize(
        with_source_key(workbooks)
        .select(*SOURCE_KEY, "file_id", "received_at")
        .join(file_statuses, "file_id")
    )
    states = store.states().join(
        files.select(*SOURCE_KEY).distinct(), list(SOURCE_KEY), "left_semi"
    )
    load_result = load_sources(
        files, scan.lines, states, store.stored_lines(states), look_back_days
    )
    store.publish(load_result)
    return load_result.runs
