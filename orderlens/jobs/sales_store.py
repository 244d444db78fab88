"""Storage for a feed's tables: warehouse, daily sales, landing, quarantine and the run ledger."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, fields, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc
from pyspark.sql.types import ArrayType

from orderlens.errors import StorageOwnershipError
from orderlens.functions.times import month_start, utc_now
from orderlens.operators.frames import literal_rows
from orderlens.operators.ledger import FAILED, RUNNING, SUCCESS
from orderlens.operators.slices import get_slice_key
from orderlens.operators.warehouse import MONTH_COLUMN, filter_new_lines
from orderlens.schemas import (
    DAILY_SALES_SCHEMA,
    DATE,
    LOAD_EVENT_SCHEMA,
    LONG,
    QUARANTINED_LINE_SCHEMA,
    SOURCE_LINE_SCHEMA,
    STRING,
    WAREHOUSE_LINE_SCHEMA,
    record,
)
from orderlens.session import override_sql_conf
from orderlens.sources.filesystem import qualify_path, read_text_file, write_text_file
from orderlens.sources.parquet import read_parquet
from orderlens.sources.tables import StagedPart, PartitionedTable

DEFAULT_FEED = "orders"

_RECENT_RUNS = 8
_OPEN_MONTHS = 4


@dataclass(frozen=True)
class LoadRecord:
    """Metrics of a successful load and the state the next load resumes from. Defaults represent empty storage.

    ``warehouse_parts`` and ``daily_part`` identify the published parts of the two tables, so writing
    this record commits the load.
    """

    load_id: int | None = None
    load_mode: str | None = None
    watermark_value: datetime | None = None
    boundary_date: datetime | None = None
    historical_hash: str | None = None
    rows_in_source: int = 0
    rows_in_stg: int = 0
    rows_quarantined: int = 0
    rows_loaded_to_dwh: int = 0
    rows_skipped_in_dwh: int = 0
    warehouse_rows: int = 0
    warehouse_parts: tuple[int, ...] = ()
    daily_part: int | None = None
    missing_columns: tuple[str, ...] = ()
    extra_columns: tuple[str, ...] = ()

    def carried_into(self, load_id: int, load_mode: str) -> LoadRecord:
        """Return a new run's initial record, keeping watermarks and table state and resetting per-run metrics."""
        zero_counts = {
            field.name: 0 for field in fields(self) if field.name.startswith("rows_")
        }
        return replace(
            self,
            load_id=load_id,
            load_mode=load_mode,
            missing_columns=(),
            extra_columns=(),
            **zero_counts,
        )


LEDGER_EVENT_SCHEMA = record(
    LOAD_EVENT_SCHEMA,
    load_mode=STRING,
    rows_in_source=LONG,
    rows_quarantined=LONG,
    warehouse_rows=LONG,
    warehouse_parts=ArrayType(LONG),
    daily_part=LONG,
    missing_columns=ArrayType(STRING),
    extra_columns=ArrayType(STRING),
)


class RunLedger:
    """Tracks one feed's runs in a run table that may be shared by several feeds.

    Run ``n`` has start event ``2n - 1`` and end event ``2n``.
    """

    def __init__(self, spark: SparkSession, path: str, feed: str):
        self._events = PartitionedTable(spark, path, LEDGER_EVENT_SCHEMA)
        self._feed = feed

    def events(self) -> DataFrame:
        """Return the events of all feeds, in the format expected by :mod:`orderlens.operators.ledger`."""
        return self._events.read()

    def start(self) -> int:
        """Start a run and return its id."""
        load_id = self._events.next_part() // 2 + 1
        self._write(2 * load_id - 1, RUNNING, load_id=load_id)
        return load_id

    def succeed(self, load: LoadRecord) -> None:
        """Mark a run as successful, which publishes its output."""
        self._write(2 * load.load_id, SUCCESS, **asdict(load))

    def fail(self, load_id: int, message: str) -> None:
        """Mark a run as failed."""
        self._write(2 * load_id, FAILED, load_id=load_id, error_message=message)

    def last_success(self) -> LoadRecord:
        """Return the feed's latest successful run, ignoring failed and unfinished runs."""
        is_success = (col("status") == SUCCESS) & (col("feed_name") == self._feed)
        end_event_ids = [
            part for part in reversed(self._events.parts()) if part % 2 == 0
        ]
        for parts in filter(
            None, (end_event_ids[:_RECENT_RUNS], end_event_ids[_RECENT_RUNS:])
        ):
            if (
                event := self._events.read(parts)
                .filter(is_success)
                .orderBy(desc("load_id"))
                .first()
            ):
                values = (event[field.name] for field in fields(LoadRecord))
                return LoadRecord(
                    *(
                        tuple(value) if isinstance(value, list) else value
                        for value in values
                    )
                )
        return LoadRecord()

    def _write(self, event_id: int, status: str, **details: object) -> None:
        event = {
            "event_id": event_id,
            "feed_name": self._feed,
            "status": status,
            "event_at": utc_now(),
            **details,
        }
        self._events.put(
            literal_rows(self._events.spark, LEDGER_EVENT_SCHEMA, [event]), event_id
        )


class WarehouseTable(PartitionedTable):
    """Warehouse lines, partitioned by month to enable partition pruning on time filters."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark,
            path,
            record(WAREHOUSE_LINE_SCHEMA, **{MONTH_COLUMN: DATE}),
            [MONTH_COLUMN],
        )

    def draft(self, df: DataFrame, part: int) -> StagedPart:
        # Each task covers few months. With concurrent writers, Spark sorts by month only if the limit is exceeded.
        with override_sql_conf(
            df.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": _OPEN_MONTHS}
        ):
            return super().draft(
                df.withColumn(MONTH_COLUMN, month_start(col("invoicedate"))), part
            )

    def append_unseen(self, lines: DataFrame) -> DataFrame:
        """Append the lines whose ``row_hash`` is not yet in the table, and return the written rows."""
        return self.read(
            [self.append(filter_new_lines(lines, self.read(), lines.count()))]
        )

    def _is_scattered(self, df: DataFrame) -> bool:
        return not get_slice_key(df)


class SalesStore:
    """The tables that loads write under a storage location. Each feed has its own location.

    The first load writes a metadata file with the owning feed and the path of its shared run table, if any,
    so readers do not need to specify either.
    """

    def __init__(
        self,
        spark: SparkSession,
        storage: str,
        feed: str | None = None,
        run_table: str | None = None,
    ):
        self._spark = spark
        self._storage = storage
        self._owner_note = f"{storage}/feed.json"
        self._noted_owner = json.loads(read_text_file(spark, self._owner_note) or "{}")
        overrides = {
            "feed": feed,
            "run_table": run_table and qualify_path(spark, run_table),
        }
        self._owner = (
            {"feed": DEFAULT_FEED}
            | self._noted_owner
            | {key: value for key, value in overrides.items() if value}
        )
        self.ledger = RunLedger(
            spark,
            self._owner.get("run_table", f"{storage}/load_run_events"),
            self._owner["feed"],
        )
        self.landing = PartitionedTable(
            spark, f"{storage}/landed_lines", SOURCE_LINE_SCHEMA
        )
        self.quarantine = PartitionedTable(
            spark, f"{storage}/quarantined_lines", QUARANTINED_LINE_SCHEMA
        )
        self.warehouse_parts = WarehouseTable(spark, f"{storage}/orders_clean")
        self.daily_versions = PartitionedTable(
            spark, f"{storage}/sales_daily", DAILY_SALES_SCHEMA
        )

    def claim(self) -> None:
        """Register this feed as the location's owner, or raise :class:`StorageOwnershipError` on a conflict."""
        if not self._noted_owner:
            write_text_file(self._spark, self._owner_note, json.dumps(self._owner))
            self._noted_owner = self._owner
        elif self._noted_owner != self._owner:
            raise StorageOwnershipError(
                f"{self._storage} belongs to {self._noted_owner}, not to {self._owner}"
            )

    def warehouse(self, as_of: LoadRecord | None = None) -> DataFrame:
        """Read the warehouse as of the given load (default: the latest successful load)."""
        return self.warehouse_parts.read(
            (as_of or self.ledger.last_success()).warehouse_parts
        )

    def daily(self, as_of: LoadRecord | None = None) -> DataFrame:
        """Read the daily sales table as of the given load (default: the latest successful load)."""
        return self.daily_versions.read(
            [(as_of or self.ledger.last_success()).daily_part]
        )

    def superseded_folders(self) -> list[str]:
        """List the folders superseded by the latest successful load, for a retention policy to expire.

        These are the warehouse parts and daily table versions it does not reference, plus all earlier abandoned
        writes. Landing and quarantine data is retained as an audit trail and is never listed.
        """
        latest_load = self.ledger.last_success()
        if latest_load.load_id is None:
            return []
        published = (
            (self.warehouse_parts, latest_load.warehouse_parts),
            (self.daily_versions, [latest_load.daily_part]),
        )
        return [
            folder
            for table, parts in published
            for folder in table.folders_besides(parts, latest_load.load_id)
        ]


def open_warehouse(spark: SparkSession, location: str) -> DataFrame:
    """Read warehouse lines from a :class:`SalesStore` location, falling back to a plain Parquet table."""
    store = SalesStore(spark, location)
    latest_load = store.ledger.last_success()
    return (
        store.warehouse(latest_load)
        if latest_load.load_id
        else read_parquet(spark, location, WAREHOUSE_LINE_SCHEMA)
    )
