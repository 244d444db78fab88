"""Scoring with automatic retraining when feature drift is detected."""

from __future__ import annotations

from dataclasses import asdict, dataclass, fields, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, stddev

from orderlens.jobs.load import collect_distinct_numbers
from orderlens.jobs.model_store import ModelStore
from orderlens.jobs.score import ScoringOptions, read_scoring_run, score_inputs
from orderlens.jobs.train import (
    Candidate,
    TrainingOptions,
    fit_candidate,
    fit_candidates,
    register_candidate,
)
from orderlens.operators.classifier import has_inputs
from orderlens.operators.evaluation import exact_auc
from orderlens.operators.frames import literal_rows
from orderlens.schemas import MODEL_INPUTS, RETRAINING_RECORD_SCHEMA
from orderlens.session import materialize


@dataclass(frozen=True)
class RetrainingRun:
    """A run's scoring results (if a model was active) and training results (if a model was trained)."""

    run_id: int
    rows_count: int
    model_id: int | None = None
    drift_detected_mean: bool = False
    drift_detected_std: bool = False
    score_auc: float | None = None
    new_model_id: int | None = None
    holdout_auc: float | None = None


def run_score_and_retrain(
    features: DataFrame,
    storage: str,
    run_id: int,
    training_options: TrainingOptions = TrainingOptions(),
    scoring_options: ScoringOptions = ScoringOptions(),
    candidate: Candidate | None = None,
) -> RetrainingRun:
    """Score one run's features with the active model, and train a new model on drift or if none is active.

    Rows with a missing model input are dropped. The new model is activated only if it passes the AUC gate,
    and existing scores are never rewritten. Pass ``candidate`` to use a pre-fitted model as the new model.
    Idempotent: rerunning a completed run returns its stored record without writing anything.
    """
    spark = features.sparkSession
    store = ModelStore(spark, storage)
    if store.retraining_runs.holds(run_id):
        run_row = store.retraining_runs.read(run_id).first()
        return RetrainingRun(*(run_row[field.name] for field in fields(RetrainingRun)))

    inputs = materialize(
        features.filter(has_inputs()).select("customerid", *MODEL_INPUTS, "target")
    )
    if active_model := store.registry.read().filter("is_active").first():
        already_scored = store.scores.holds(run_id)
        scoring_run = (
            read_scoring_run(store, run_id)
            if already_scored
            else score_inputs(store, active_model, inputs, run_id, scoring_options)
        )
        labelled_scores = store.scores.read(run_id).join(
            _select_labelled_rows(inputs), "customerid"
        )
        run = RetrainingRun(
            **asdict(scoring_run), score_auc=exact_auc(labelled_scores).first().roc_auc
        )
    else:
        run = RetrainingRun(run_id, inputs.count())

    if run.model_id is None or run.drift_detected_mean or run.drift_detected_std:
        candidate = candidate or fit_candidate(
            _select_labelled_rows(inputs), training_options.boosting
        )
        training_run = register_candidate(store, candidate, None, training_options)
        run = replace(
            run, new_model_id=training_run.model_id, holdout_auc=candidate.roc_auc
        )
    store.retraining_runs.put(
        literal_rows(spark, RETRAINING_RECORD_SCHEMA, [asdict(run)]), run_id
    )
    return run


def replay_feature_runs(
    archive: DataFrame,
    storage: str,
    training_options: TrainingOptions = TrainingOptions(),
    scoring_options: ScoringOptions = ScoringOptions(),
) -> list[RetrainingRun]:
    """Backfill from archived features, calling :func:`run_score_and_retrain` per ``run_id`` in ascending order.

    Models for the runs that are expected to retrain are fitted concurrently up front. This is only an
    optimization: each run still decides whether to retrain, and fits its own model if none was pre-fitted.
    """
    features_by_run = {
        run_id: archive.filter(col("run_id") == run_id)
        for run_id in collect_distinct_numbers(archive, "run_id")
    }
    training_run_ids = _forecast_training_runs(archive, scoring_options.drift_threshold)
    candidates = fit_candidates(
        archive.sparkSession,
        [_select_labelled_rows(features_by_run[run_id]) for run_id in training_run_ids],
        training_options.boosting,
    )
    candidates_by_run = dict(zip(training_run_ids, candidates))
    return [
        run_score_and_retrain(
            features,
            storage,
            run_id,
            training_options,
            scoring_options,
            candidates_by_run.get(run_id),
        )
        for run_id, features in features_by_run.items()
    ]


def _select_labelled_rows(features: DataFrame) -> DataFrame:
    return features.filter(has_inputs() & col("target").isin(0, 1)).select(
        "customerid", *MODEL_INPUTS, "target"
    )


def _forecast_training_runs(archive: DataFrame, drift_threshold: float) -> list[int]:
    """Estimate which runs will train, using ``avg`` and ``stddev`` and assuming every model passes the AUC gate."""
    stat_exprs = (
        agg_func(name).cast("double")
        for name in MODEL_INPUTS
        for agg_func in (avg, stddev)
    )
    training_run_ids, baseline_stats = [], []
    for run_id, *current_stats in (
        archive.filter(has_inputs())
        .groupBy("run_id")
        .agg(*stat_exprs)
        .orderBy("run_id")
        .collect()
    ):
        pairs = (
            pair for pair in zip(current_stats, baseline_stats) if None not in pair
        )
        if not baseline_stats or any(
            100 * abs(current - baseline) > drift_threshold * abs(baseline)
            for current, baseline in pairs
        ):
            training_run_ids.append(run_id)
            baseline_stats = current_stats
    return training_run_ids
