"""Scoring: apply the active model to the current customers, segment them, and check for drift."""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass, fields, replace

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit

from orderlens.functions.times import timestamp_ntz_literal, utc_now
from orderlens.jobs.model_store import ModelStore
from orderlens.jobs.sales_store import open_warehouse
from orderlens.operators import drift
from orderlens.operators.classifier import get_input_names, predict
from orderlens.operators.features import require_customers, scoring_inputs
from orderlens.operators.frames import literal_rows
from orderlens.operators.periods import Timeline
from orderlens.operators.profile import compute_exact_profile
from orderlens.operators.segments import (
    classify_scores,
    pivot_predictions_by_segment,
    compute_segment_distribution,
    summarize_probabilities,
)
from orderlens.reporting import log_report
from orderlens.schemas import SCORING_RECORD_SCHEMA
from orderlens.session import materialize
from orderlens.settings import (
    DRIFT_THRESHOLD_PCT,
    SCORING_WINDOWS,
    SegmentThresholds,
    WindowConfig,
    validate_fraction,
)
from orderlens.sources.models import load_model

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ScoringOptions:
    """Segment thresholds and the feature drift threshold, expressed as a percentage change."""

    cuts: SegmentThresholds = SegmentThresholds()
    drift_threshold: float = DRIFT_THRESHOLD_PCT


@dataclass(frozen=True)
class ScoringRun:
    """A recorded scoring run."""

    run_id: int
    model_id: int
    rows_count: int
    drift_detected_mean: bool
    drift_detected_std: bool


def build_score_rows(
    model: PipelineModel,
    inputs: DataFrame,
    model_id: int,
    threshold: float,
    segment_thresholds: SegmentThresholds = SegmentThresholds(),
) -> DataFrame:
    """Build score history rows by adding probability, prediction, segment, model id and timestamp to the inputs."""
    predictions = classify_scores(
        predict(model, inputs),
        validate_fraction("threshold", threshold),
        segment_thresholds,
    )
    return predictions.withColumns(
        {"model_id": lit(model_id), "scored_at": timestamp_ntz_literal(utc_now())}
    )


def run_scoring(
    spark: SparkSession,
    warehouse_path: str,
    storage: str,
    windows: WindowConfig = SCORING_WINDOWS,
    options: ScoringOptions = ScoringOptions(),
    run_id: int | None = None,
) -> ScoringRun:
    """Score every customer in the feature window. Drift is recorded but never blocks scoring.

    Scores are committed last, so an interrupted run can be retried with the same id. Passing the
    ``run_id`` of a completed run returns its record without writing anything.

    Raises:
        MissingModelError: if no model is active.
        EmptyInputError: if the feature window has no customers.
    """
    store = ModelStore(spark, storage)
    run_id = store.scores.next_id() if run_id is None else run_id
    if store.scores.holds(run_id):
        return read_scoring_run(store, run_id)

    active_model = store.registry.active()
    lines = open_warehouse(spark, warehouse_path)
    timeline = Timeline.of(
        lines,
        replace(
            windows, recency_from=active_model.recency_from or windows.recency_from
        ),
    )
    require_customers(lines, timeline)
    inputs = materialize(scoring_inputs(lines, timeline))
    return score_inputs(store, active_model, inputs, run_id, options, windows)


def score_inputs(
    store: ModelStore,
    active_model: Row,
    inputs: DataFrame,
    run_id: int,
    options: ScoringOptions,
    windows: WindowConfig | None = None,
) -> ScoringRun:
    """Score precomputed inputs with a registered model, and write the drift report, run record and scores."""
    spark = inputs.sparkSession
    model = load_model(spark, active_model.model_path)
    scores = build_score_rows(
        model, inputs, active_model.model_id, active_model.threshold, options.cuts
    )

    comparison = drift.compare_to_baseline(
        compute_exact_profile(inputs, features=get_input_names(model)),
        store.baselines.read(active_model.model_id),
    )
    store.drift.put(
        drift.feature_report(comparison, threshold=options.drift_threshold), run_id
    )
    drift_flags = (
        store.drift.read(run_id).agg(*drift.run_flags(options.drift_threshold)).first()
    )

    run = ScoringRun(
        run_id, active_model.model_id, inputs.count(), **drift_flags.asDict()
    )
    record = {
        **asdict(run),
        "drift_threshold": options.drift_threshold,
        "created_at": utc_now(),
    }
    record |= asdict(windows) if windows else {}
    store.scoring_runs.upsert(literal_rows(spark, SCORING_RECORD_SCHEMA, [record]))
    store.scores.put(scores, run_id)
    _log_reports(store, run_id, options.cuts)
    return run


def _log_reports(
    store: ModelStore, run_id: int, segment_thresholds: SegmentThresholds
) -> None:
    if logger.isEnabledFor(logging.INFO):
        scores = store.scores.read(run_id)
        log_report(logger, "probabilities", summarize_probabilities(scores))
        log_report(
            logger, "segments", compute_segment_distribution(scores, segment_thresholds)
        )
        log_report(logger, "predictions", pivot_predictions_by_segment(scores))
        log_report(logger, "drift", store.drift.read(run_id))


def read_scoring_run(store: ModelStore, run_id: int) -> ScoringRun:
    """Read the record of a run whose scores are already committed."""
    run_row = store.scoring_runs.read().filter(col("run_id") == run_id).first()
    if run_row is None:
        raise ValueError(f"the scores of run {run_id} were adopted without a record")
    return ScoringRun(*(run_row[field.name] for field in fields(ScoringRun)))
