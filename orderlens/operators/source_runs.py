"""Batched incremental loading of multiple sources using joins and running aggregates.

Each file is one run of its source. Processing files sequentially would launch several Spark jobs
per file. Whether a run appends or rebuilds depends only on its own file and the previous successful
one, so the load mode can be determined for all runs of all sources at once.

A *generation* is a rebuild and the appends that follow it, identified by the rebuild's ``file_id``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, struct, when

from orderlens.functions.lines import is_sale, quarantine_reason
from orderlens.functions.numbers import zero_if_null
from orderlens.operators.alignment import conform_to_schema
from orderlens.operators.frames import first_per_key, prepare_lookup_join
from orderlens.operators.history import fingerprint_agg, in_look_back, with_line_terms
from orderlens.operators.ledger import APPEND, REBUILD, SUCCESS
from orderlens.operators.ordering import (
    POSITION,
    add_cumulative_columns,
    running_max,
    add_sort_position,
    latest,
    total,
)
from orderlens.operators.staging import (
    conform_lines,
    deduplicate_lines,
    normalize_and_hash_lines,
)
from orderlens.schemas import (
    LONG,
    SOURCE_KEY_SCHEMA,
    SOURCE_KEY,
    STRING,
    TIMESTAMP_NTZ,
    record,
)
from orderlens.session import materialize, materialize_as_table
from orderlens.settings import LOOK_BACK_DAYS

SOURCE_RUN_SCHEMA = record(
    SOURCE_KEY_SCHEMA,
    file_id=LONG,
    received_at=TIMESTAMP_NTZ,
    status=STRING,
    error_message=STRING,
    load_mode=STRING,
    inserted_rows=LONG,
    run_no=LONG,
    generation=LONG,
    warehouse_rows=LONG,
    watermark=TIMESTAMP_NTZ,
    boundary=TIMESTAMP_NTZ,
    fingerprint=STRING,
)
"""Schema of a run. Columns from ``run_no`` onward hold the source's state after the run, even if it failed."""


@dataclass(frozen=True)
class SourceLoadResult:
    """The result of :func:`load_sources`. Staged and inserted lines include ``file_id`` and ``generation``."""

    runs: DataFrame
    staged: DataFrame
    inserted: DataFrame


def load_sources(
    files: DataFrame,
    lines: DataFrame,
    source_states: DataFrame,
    stored_keys: DataFrame,
    look_back_days: int | None = LOOK_BACK_DAYS,
) -> SourceLoadResult:
    """Process each file as a load of its source, in arrival order.

    Args:
        files: One row per file with its source key, ``received_at``, ``status``, ``error_message`` and ``boundary``.
        lines: Raw lines from the successful files, with ``file_id``.
        source_states: The most recent previous run of each source, if any.
        stored_keys: ``generation`` and ``row_hash`` of the lines stored as of those runs.
    """
    run_history = source_states.withColumn("arriving", lit(False)).unionByName(
        files.withColumn("arriving", lit(True)), allowMissingColumns=True
    )
    runs = add_sort_position(
        run_history, *SOURCE_KEY, "arriving", "received_at", "file_id"
    )
    runs = _with_generations(_with_fingerprints(runs, lines, look_back_days))
    sales = materialize_as_table(normalize_and_hash_lines(lines.filter(is_sale())))
    runs = _with_watermarks(runs, sales)

    staged = materialize_as_table(_stage_sales(sales, runs))
    dedup_keys = ["generation", "row_hash"]
    deduplicated = first_per_key(conform_lines(staged), dedup_keys, [POSITION])
    inserted = materialize_as_table(
        deduplicated.join(stored_keys, dedup_keys, "left_anti")
    )

    insert_counts = inserted.groupBy("file_id").count()
    with_counts = runs.join(insert_counts, "file_id", "left").withColumn(
        "inserted_rows", zero_if_null("count")
    )
    row_increment = when(col("arriving"), col("inserted_rows")).otherwise(
        col("warehouse_rows")
    )
    with_totals = add_cumulative_columns(
        with_counts,
        [*SOURCE_KEY, "generation"],
        inclusive=True,
        warehouse_rows=total(row_increment),
    )
    return SourceLoadResult(
        materialize(
            conform_to_schema(with_totals.filter("arriving"), SOURCE_RUN_SCHEMA)
        ),
        staged,
        inserted,
    )


def _is_new_successful_load() -> Column:
    return col("arriving") & (col("status") == SUCCESS)


def _build_state_struct(*column_names: str) -> Column:
    """Wrap state columns in a struct to distinguish null state values from a failed run, whose struct is null."""
    return when(_is_new_successful_load() | ~col("arriving"), struct(*column_names))


def _with_fingerprints(
    runs: DataFrame, lines: DataFrame, look_back_days: int | None
) -> DataFrame:
    """Fingerprint each file at its own boundary and at the boundary of its source's previous load."""
    with_previous = add_cumulative_columns(
        runs, SOURCE_KEY, previous=latest(_build_state_struct("boundary"))
    )
    boundaries = prepare_lookup_join(
        with_previous.filter(_is_new_successful_load()).select(
            "file_id", "boundary", "previous"
        )
    )
    fingerprints = (
        with_line_terms(lines.join(boundaries, "file_id"))
        .groupBy("file_id")
        .agg(
            fingerprint_agg(in_look_back(col("boundary"), look_back_days)).alias("own"),
            fingerprint_agg(
                in_look_back(col("previous.boundary"), look_back_days)
            ).alias("recheck"),
        )
    )
    return materialize(
        runs.join(fingerprints, "file_id", "left").withColumn(
            "fingerprint", coalesce("fingerprint", "own")
        )
    )


def _with_generations(runs: DataFrame) -> DataFrame:
    """Assign each run's load mode and generation, and forward-fill source state across failed runs."""
    with_previous = add_cumulative_columns(
        runs, SOURCE_KEY, previous=latest(_build_state_struct("fingerprint"))
    )
    load_mode = when(col("recheck") == col("previous.fingerprint"), APPEND).otherwise(
        REBUILD
    )
    forward_filled = add_cumulative_columns(
        with_previous.withColumn(
            "load_mode", when(_is_new_successful_load(), load_mode)
        ),
        SOURCE_KEY,
        inclusive=True,
        generation=latest(
            coalesce("generation", when(col("load_mode") == REBUILD, col("file_id")))
        ),
        run_no=total(coalesce("run_no", lit(1))),
        marks=latest(_build_state_struct("boundary", "fingerprint")),
    )
    state_cols = {name: col("marks")[name] for name in ("boundary", "fingerprint")}
    return materialize(
        forward_filled.withColumns(state_cols).drop(
            "marks", "previous", "own", "recheck"
        )
    )


def _stage_sales(sales: DataFrame, runs: DataFrame) -> DataFrame:
    """Keep each file's sales at or after its run's starting watermark and deduplicate them per file."""
    start_watermarks = prepare_lookup_join(
        runs.filter(_is_new_successful_load()).select(
            "file_id", "generation", "starts_from", POSITION
        )
    )
    in_scope = col("starts_from").isNull() | (col("invoicedate") >= col("starts_from"))
    return deduplicate_lines(
        sales.join(start_watermarks, "file_id").filter(in_scope), ["file_id"]
    )


def _with_watermarks(runs: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute each run's starting watermark (``starts_from``) and resulting ``watermark``.

    This is a running maximum with one exception: a watermark can fall between two duplicates within the
    same minute, which stages the later one and advances the watermark by a few seconds. Only affected
    sources need further iterations, each of which finalizes at least one more of their runs.
    """
    candidates = materialize(_select_watermark_candidates(sales))
    event_time = col("invoicedate")
    start = col("starts_from")
    previous_start = col("guess")
    line_time_ranges = candidates.groupBy("file_id", "row_hash").agg(
        F.min(event_time).alias("first"), F.max(event_time).alias("last")
    )
    duplicate_ranges = (
        line_time_ranges.filter("first < last")
        .groupBy("file_id")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
    )
    splits_duplicates = (col("first") < start) & (start <= col("last"))

    def advance_watermarks(pending_runs: DataFrame, staged: DataFrame) -> DataFrame:
        max_event_times = (
            conform_lines(staged)
            .groupBy("file_id")
            .agg(F.max(event_time).alias("reached"))
        )
        with_max_time = pending_runs.withColumnRenamed("starts_from", "guess").join(
            max_event_times, "file_id", "left"
        )
        run_watermark = coalesce("reached", when(~col("arriving"), col("watermark")))
        with_start = add_cumulative_columns(
            with_max_time,
            [*SOURCE_KEY, "generation"],
            starts_from=running_max(run_watermark),
        )
        return materialize(
            with_start.withColumn("watermark", greatest(start, run_watermark)).drop(
                "reached"
            )
        )

    initial_runs = runs.join(duplicate_ranges, "file_id", "left").withColumn(
        "starts_from", lit(None).cast(TIMESTAMP_NTZ)
    )
    runs = advance_watermarks(initial_runs, deduplicate_lines(candidates, ["file_id"]))
    converged_runs = []
    while not (
        changed_runs := runs.filter(
            ~previous_start.eqNullSafe(start)
            & (previous_start.isNotNull() | splits_duplicates)
        )
    ).isEmpty():
        affected_sources = prepare_lookup_join(
            changed_runs.select(*SOURCE_KEY).distinct()
        )
        converged_runs.append(
            runs.join(affected_sources, list(SOURCE_KEY), "left_anti")
        )
        pending_runs = runs.join(affected_sources, list(SOURCE_KEY), "left_semi").drop(
            "guess"
        )
        runs = advance_watermarks(pending_runs, _stage_sales(candidates, pending_runs))
    return reduce(DataFrame.unionByName, [*converged_runs, runs]).drop(
        "guess", "first", "last"
    )


def _select_watermark_candidates(sales: DataFrame) -> DataFrame:
    """Select the few lines in each file that could determine its run's watermark, for any starting watermark.

    A run's watermark always reaches the earliest timestamp of any duplicate group with no quarantined
    lines. The latest such timestamp is a lower bound, so groups entirely before it can be pruned.
    """
    duplicate_groups = materialize(
        sales.groupBy("file_id", "row_hash").agg(
            when(count(quarantine_reason()) == 0, F.min("invoicedate")).alias(
                "certain"
            ),
            F.max("invoicedate").alias("possible"),
        )
    )
    lower_bounds = prepare_lookup_join(
        duplicate_groups.groupBy("file_id").agg(F.max("certain").alias("floor"))
    )
    candidate_groups = duplicate_groups.join(lower_bounds, "file_id").filter(
        col("floor").isNull() | (col("possible") >= col("floor"))
    )
    return sales.join(
        prepare_lookup_join(candidate_groups.select("file_id", "row_hash")),
        ["file_id", "row_hash"],
        "left_semi",
    )
