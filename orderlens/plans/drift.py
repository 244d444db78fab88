"""Profiles of the model inputs, and their drift from a baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.jobs.model_store import ModelStore
from orderlens.jobs.train import compute_baseline
from orderlens.operators import drift, features, profile
from orderlens.plans.features import (
    BACKFILL_SHIFTS,
    load_warehouse_with_timeline,
    feature_backfill,
)
from orderlens.schemas import MODEL_INPUTS
from orderlens.session import materialize, scratch_folder
from orderlens.settings import SCORING_WINDOWS, TRAINING_SHIFT_DAYS, TRAINING_WINDOWS
from orderlens.sources.parquet import read_table


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation and exact quartiles of each model input per scoring run."""
    return profile.compute_exact_profile(
        read_table(spark, data_dir, "archived_features"), ["run_id"]
    )


def feature_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute :func:`feature_profile` in a single pass, with approximate quartiles."""
    return profile.compute_approximate_profile(
        read_table(spark, data_dir, "archived_features"), ["run_id"]
    )


def drift_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the training window's statistics to the stored baselines under a new model id, and return them."""
    lines, timeline = load_warehouse_with_timeline(spark, data_dir, TRAINING_WINDOWS)
    features.require_customers(lines, timeline)

    baselines = ModelStore(spark, scratch_folder(spark, "baselines")).baselines
    baselines.adopt(read_table(spark, data_dir, "model_baselines"))
    trained_ids = read_table(spark, data_dir, "training_runs").select("model_id")
    existing_ids = trained_ids.union(baselines.read().select("model_id"))
    model_id = (existing_ids.agg(F.max("model_id")).first()[0] or 0) + 1
    dataset = materialize(features.model_inputs(lines, timeline))
    baselines.append(materialize(compute_baseline(dataset)), model_id)
    return baselines.read(model_id).drop("created_at")


def drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each scoring run's inputs with its model's baseline and flag the features that drifted."""
    runs = read_table(spark, data_dir, "scoring_runs")
    baselines = read_table(spark, data_dir, "model_baselines")
    comparison_df = drift.compare_runs(
        feature_profile(spark, data_dir), runs, baselines
    )
    return drift.feature_report(comparison_df, "run_id", "baseline_id")


def scoring_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return a summary of each scoring run: model, row count, window and the two drift flags."""
    runs = read_table(spark, data_dir, "scoring_runs")
    current_stats = profile.compute_moments(
        read_table(spark, data_dir, "archived_features"), ["run_id"]
    )
    comparison_df = drift.compare_runs(
        current_stats, runs, read_table(spark, data_dir, "model_baselines")
    )
    runs_table = ModelStore(spark, scratch_folder(spark, "scoring")).scoring_runs
    runs_table.upsert(
        drift.summarize_scoring_runs(
            runs, read_table(spark, data_dir, "customer_scores"), comparison_df
        )
    )
    flag_columns = ("drift_detected_mean", "drift_detected_std")
    return runs_table.read().select(
        "run_id",
        "model_id",
        "rows_count",
        "f_start",
        "f_end",
        *flag_columns,
        "drift_threshold",
    )


def window_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute drift from the training window to the scoring window, using both recency definitions.

    ``days_since_last_order`` always drifts because it is measured to the latest invoice date;
    ``recency_to_cutoff`` shows the drift that remains after removing the window shift.
    """
    inputs = features.model_inputs_by_shift(
        *load_warehouse_with_timeline(spark, data_dir), [TRAINING_SHIFT_DAYS, 0]
    )
    inputs_with_recency = inputs.withColumn(
        "recency_to_cutoff", features.recency_to_cutoff(SCORING_WINDOWS)
    )
    feature_names = [*MODEL_INPUTS, "recency_to_cutoff"]
    return drift.drift_between_shifts(
        inputs_with_recency, feature_names, TRAINING_SHIFT_DAYS, current_shift=0
    )


def shift_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the customer count, repeat rate and drift against the training window for each backfill shift."""
    return drift.backtest(
        feature_backfill(spark, data_dir), BACKFILL_SHIFTS, TRAINING_SHIFT_DAYS
    )
