"""Load a full-history source into the warehouse and the daily sales table.

A run appends lines at or after the watermark. If the source's look-back window has changed since the
last successful run, or there is no such run, it rebuilds the warehouse instead. In both modes, output
is written alongside the published tables, and the success record commits both tables atomically. A
failed or killed run therefore leaves published data unchanged; rerun the load to recover.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass, replace
from datetime import date, datetime
from types import TracebackType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    explode,
    try_to_date,
    when,
)

from orderlens.errors import EmptyInputError, StorageOwnershipError
from orderlens.functions.lines import (
    has_amount_overflow,
    hash_collision_dates,
    quarantine_reason,
)
from orderlens.functions.times import timestamp_ntz_literal
from orderlens.jobs.sales_store import DEFAULT_FEED, LoadRecord, SalesStore
from orderlens.operators.alignment import align_columns, column_differences
from orderlens.operators.frames import repartition_small_input
from orderlens.operators.history import fingerprints_at
from orderlens.operators.ledger import APPEND, COMPACT, REBUILD
from orderlens.operators.quality import enforce_quality, build_line_checks
from orderlens.operators.sales import aggregate_daily_sales
from orderlens.operators.staging import conform_lines, quarantined_lines, stage_lines
from orderlens.operators.warehouse import (
    MONTH_COLUMN,
    is_in_dates,
    filter_by_time_range,
    filter_by_dates,
    filter_new_lines,
)
from orderlens.schemas import DATE, SOURCE_LINE_SCHEMA, record
from orderlens.session import override_sql_conf
from orderlens.settings import LOOK_BACK_DAYS
from orderlens.sources.parquet import read_source

logger = logging.getLogger(__name__)

_MONTHLY_SOURCE_SCHEMA = record(SOURCE_LINE_SCHEMA, **{MONTH_COLUMN: DATE})
_FITS_WAREHOUSE_COLUMN = "_fits"


@dataclass(frozen=True)
class LoadOptions:
    """Options for a load run.

    Attributes:
        feed: the name used to record runs and look up their watermarks.
        run_table: the path of a run table shared by several feeds; defaults to one in the storage location.
        look_back_days: days before the boundary date to check for changes; ``None`` checks all history.
        strict: fail on undated or oversized lines instead of quarantining them.
        force_rebuild: rebuild even if the look-back window is unchanged.
        land: copy the ingested raw lines to the landing table unchanged (all lines in a rebuild).
            Disable this if the source is already an archive.
    """

    feed: str = DEFAULT_FEED
    look_back_days: int | None = LOOK_BACK_DAYS
    strict: bool = False
    force_rebuild: bool = False
    land: bool = True
    run_table: str | None = None


@dataclass(frozen=True)
class _StagedSummary:
    """Row count, latest timestamp and distinct dates of the loadable staged lines, plus the quarantined row count."""

    lines: int
    latest: datetime | None
    dates: list[date]
    quarantined: int

    @staticmethod
    def aggregates() -> list[Column]:
        valid_ts = when(col(_FITS_WAREHOUSE_COLUMN), col("invoicedate"))
        return [
            count(valid_ts),
            F.max(valid_ts),
            collect_set(valid_ts.cast(DATE)),
            count_if(~col(_FITS_WAREHOUSE_COLUMN)),
        ]


class LoadRun:
    """A single load run tracked in the ledger. When used as a context manager, it also records failures."""

    def __init__(
        self, spark: SparkSession, storage: str, options: LoadOptions = LoadOptions()
    ):
        self._store = SalesStore(spark, storage, options.feed, options.run_table)
        self._options = options
        self.load_id = self._store.ledger.start()
        try:
            self._store.claim()
        except StorageOwnershipError as error:
            self._store.ledger.fail(self.load_id, str(error))
            raise
        self._record = self._store.ledger.last_success().carried_into(
            self.load_id, APPEND
        )
        self._staged_dates: list[date] = []

    def __enter__(self) -> LoadRun:
        return self

    def __exit__(
        self,
        kind: type | None,
        error: BaseException | None,
        traceback: TracebackType | None,
    ) -> None:
        if isinstance(error, Exception):
            self._store.ledger.fail(self.load_id, str(error))

    def stage(self, source_df: DataFrame) -> DataFrame:
        """Inspect the full source, choose between append and rebuild, and stage the lines to load."""
        schema = (
            _MONTHLY_SOURCE_SCHEMA
            if MONTH_COLUMN in source_df.columns
            else SOURCE_LINE_SCHEMA
        )
        missing, extra = column_differences(source_df.columns, schema)
        source_df = align_columns(source_df, schema)
        row_count, boundary = source_df.agg(count("*"), F.max("invoicedate")).first()
        if row_count == 0:
            raise EmptyInputError("the source holds no lines")

        recomputed_hash, fingerprint = fingerprints_at(
            source_df,
            self._record.boundary_date,
            boundary,
            look_back_days=self._options.look_back_days,
        )
        if (
            self._options.force_rebuild
            or recomputed_hash is None
            or recomputed_hash != self._record.historical_hash
        ):
            self._record = LoadRecord(self.load_id, REBUILD)
        self._record = replace(
            self._record, missing_columns=missing, extra_columns=extra
        )
        self.describe_source(row_count, boundary, fingerprint)

        watermark = self._record.watermark_value
        batch_df = (
            source_df
            if watermark is None
            else filter_by_time_range(source_df, timestamp_ntz_literal(watermark))
        )
        if self._options.land:
            self._store.landing.put(repartition_small_input(batch_df), self.load_id)
            batch_df = self._store.landing.read([self.load_id])
        return stage_lines(batch_df, with_slice=True)

    def describe_source(
        self,
        row_count: int,
        boundary: datetime | None = None,
        fingerprint: str | None = None,
    ) -> None:
        """Record source metadata for this run. Without a fingerprint, the next full-source load is a rebuild."""
        self._record = replace(
            self._record,
            rows_in_source=row_count,
            boundary_date=boundary,
            historical_hash=fingerprint,
        )

    def write_warehouse(self, staged_df: DataFrame) -> None:
        """Validate the staged lines and write the new ones without publishing them."""
        # Let adaptive query execution coalesce the cached partitions for a small append.
        with override_sql_conf(
            staged_df.sparkSession,
            {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": True},
        ):
            staged_df = staged_df.persist()
        try:
            summary = self._validate(staged_df)
            inserted_count = self._insert(staged_df, summary) if summary.lines else 0
        finally:
            staged_df.unpersist()
        previous = self._record
        self._staged_dates = summary.dates
        self._record = replace(
            previous,
            watermark_value=max(
                filter(None, (previous.watermark_value, summary.latest)), default=None
            ),
            rows_in_stg=summary.lines,
            rows_quarantined=summary.quarantined,
            rows_loaded_to_dwh=inserted_count,
            rows_skipped_in_dwh=summary.lines - inserted_count,
            warehouse_rows=previous.warehouse_rows + inserted_count,
            warehouse_parts=(
                (*previous.warehouse_parts, self.load_id)
                if inserted_count
                else previous.warehouse_parts
            ),
        )

    def publish(self) -> LoadRecord:
        """Refresh the daily sales table from the warehouse and mark the run as successful."""
        if self._staged_dates:
            self._store.daily_versions.put(self._refreshed_daily(), self.load_id)
            self._record = replace(self._record, daily_part=self.load_id)
        self._store.ledger.succeed(self._record)
        logger.info("published load %d (%s)", self.load_id, self._record.load_mode)
        return self._record

    def _validate(self, staged_df: DataFrame) -> _StagedSummary:
        if self._options.strict:
            checks = build_line_checks() | {"oversized": has_amount_overflow()}
        else:
            checks = {
                name: violated & col(_FITS_WAREHOUSE_COLUMN)
                for name, violated in build_line_checks().items()
            }
        flagged_df = staged_df.withColumn(
            _FITS_WAREHOUSE_COLUMN, quarantine_reason().isNull()
        )
        summary = _StagedSummary(
            *enforce_quality(flagged_df, checks, summary=_StagedSummary.aggregates())
        )
        if summary.quarantined:
            self._store.quarantine.put(quarantined_lines(staged_df), self.load_id)
        return summary

    def _insert(self, staged_df: DataFrame, summary: _StagedSummary) -> int:
        table = self._store.warehouse_parts
        lines_df = conform_lines(staged_df)
        if not self._record.warehouse_parts:
            table.put(lines_df, self.load_id)
            return summary.lines
        # The row hash includes the line's minute, so deduplication only needs to read the staged and collision dates.
        collision_dates_df = staged_df.select(
            explode(hash_collision_dates()).alias("day")
        )
        collision_dates = collision_dates_df.agg(
            collect_set(when(col("day") >= "0001", try_to_date("day")))
        ).first()[0]
        existing_df = filter_by_dates(
            self._store.warehouse(self._record), summary.dates + collision_dates
        )
        table.put(filter_new_lines(lines_df, existing_df, summary.lines), self.load_id)
        return table.read([self.load_id]).count()

    def _refreshed_daily(self) -> DataFrame:
        warehouse_df = self._store.warehouse(self._record)
        if self._record.daily_part is None:
            return aggregate_daily_sales(warehouse_df)
        unchanged_df = self._store.daily(self._record).filter(
            ~is_in_dates("order_date", self._staged_dates)
        )
        return unchanged_df.unionByName(
            aggregate_daily_sales(filter_by_dates(warehouse_df, self._staged_dates))
        )


def run_load(
    spark: SparkSession,
    source: str | DataFrame,
    storage: str,
    options: LoadOptions = LoadOptions(),
) -> LoadRecord:
    """Load a source from a Parquet path or a DataFrame. Handles both initial and incremental loads.

    Partition large sources by ``order_month``, so an append reads only the timestamp column for
    months before the look-back window.

    Raises:
        MissingSourceError, EmptyInputError, StorageOwnershipError, QualityGateError: after marking the run as failed.
    """
    with LoadRun(spark, storage, options) as run:
        lines_df = read_source(spark, source) if isinstance(source, str) else source
        run.write_warehouse(run.stage(lines_df))
        return run.publish()


def compact_warehouse(spark: SparkSession, storage: str) -> LoadRecord:
    """Compact the warehouse into one load partition, keeping rows and watermarks. Useful after many small appends."""
    store = SalesStore(spark, storage)
    published = store.ledger.last_success()
    if len(published.warehouse_parts) < 2:
        return published
    load_id = store.ledger.start()
    store.warehouse_parts.put(store.warehouse(published), load_id)
    compacted = replace(
        published.carried_into(load_id, COMPACT), warehouse_parts=(load_id,)
    )
    store.ledger.succeed(compacted)
    return compacted


def collect_distinct_numbers(df: DataFrame, column: str) -> list[int]:
    """Collect the distinct delivery or revision numbers in ascending order. Each corresponds to one run."""
    return sorted(df.agg(collect_set(column)).first()[0])


def replay_deliveries(
    deliveries_df: DataFrame,
    storage: str,
    options: LoadOptions = LoadOptions(land=False),
) -> Iterator[tuple[int, LoadRecord]]:
    """Backfill from archived deliveries, running one load per ``batch_no`` on all lines up to and including it."""
    for batch_no in collect_distinct_numbers(deliveries_df, "batch_no"):
        source_df = deliveries_df.filter(col("batch_no") <= batch_no)
        yield batch_no, run_load(
            deliveries_df.sparkSession, source_df, storage, options
        )
