"""Plans for training, evaluating and running the repeat-purchase model."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from orderlens.functions.scores import is_held_out
from orderlens.jobs.feature_tables import run_train_and_score
from orderlens.jobs.model_store import ModelStore
from orderlens.jobs.retrain import replay_feature_runs
from orderlens.jobs.routines import run_delivery_cycle, run_source_to_scores
from orderlens.jobs.sales_store import open_warehouse
from orderlens.jobs.score import run_scoring
from orderlens.jobs.train import (
    TrainingOptions,
    fit_candidates,
    run_shifted_training,
    run_training,
)
from orderlens.operators.classifier import (
    fit_classifier,
    has_inputs,
    get_feature_importances,
    loss_curve,
    predict,
    split_labelled,
)
from orderlens.operators.evaluation import exact_auc
from orderlens.operators.features import (
    model_inputs_by_shift,
    recency_to_cutoff,
    scoring_inputs,
)
from orderlens.operators.frames import literal_rows
from orderlens.operators.periods import Timeline
from orderlens.operators.segments import summarize_probabilities
from orderlens.plans.features import load_warehouse_with_timeline
from orderlens.reporting import publish_report
from orderlens.schemas import INT, LONG, record
from orderlens.session import materialize, scratch_folder
from orderlens.settings import SCORING_WINDOWS, TRAINING_SHIFT_DAYS, BoostingConfig
from orderlens.sources.models import load_model, save_model
from orderlens.sources.parquet import read_table, table_path

logger = logging.getLogger(__name__)

COMPARED_SHIFTS = (90, 60, 30)


def archive_model(
    spark: SparkSession, data_dir: str, boosting: BoostingConfig
) -> tuple[PipelineModel, DataFrame, DataFrame]:
    """Fit a model on the archived features of all runs and return it with its training and holdout sets."""
    training, holdout = split_labelled(
        read_table(spark, data_dir, "archived_features"), boosting
    )
    return fit_classifier(training, boosting), training, holdout


def train_classifier(
    spark: SparkSession, data_dir: str, boosting: BoostingConfig = BoostingConfig()
) -> DataFrame:
    """Fit a model on the archived features and return its predicted probabilities for the holdout set."""
    model, _, holdout = archive_model(spark, data_dir, boosting)
    return predict(model, holdout).select(
        "customerid", "run_id", "target", "probability"
    )


def feature_importance(
    spark: SparkSession, data_dir: str, boosting: BoostingConfig = BoostingConfig()
) -> DataFrame:
    """Rank the model's six features by importance."""
    model, training, _ = archive_model(spark, data_dir, boosting)
    return get_feature_importances(spark, model).withColumn(
        "train_rows", lit(training.count()).cast(LONG)
    )


def model_roundtrip(
    spark: SparkSession, data_dir: str, boosting: BoostingConfig = BoostingConfig()
) -> DataFrame:
    """Score the archived features with a fitted model, then with its reloaded copy using reversed column order."""
    model, _, _ = archive_model(spark, data_dir, boosting)
    reloaded_model = load_model(
        spark, save_model(spark, model, scratch_folder(spark, "models"), model_id=1)
    )
    scored = predict(model, read_table(spark, data_dir, "archived_features"))
    rescored = predict(
        reloaded_model, scored.select(scored.columns[::-1]), "reloaded_probability"
    )
    is_scorable = has_inputs().alias("scorable")
    return rescored.select(
        "customerid", "run_id", is_scorable, "probability", "reloaded_probability"
    )


def boosting_curve(
    spark: SparkSession, data_dir: str, boosting: BoostingConfig = BoostingConfig()
) -> DataFrame:
    """Return training and holdout loss per boosting iteration, for tuning the number of trees."""
    return loss_curve(*archive_model(spark, data_dir, boosting))


def out_of_time_validation(
    spark: SparkSession,
    data_dir: str,
    boosting: BoostingConfig = BoostingConfig(),
    reports: str | None = None,
) -> DataFrame:
    """Score the latest window with two models trained on an earlier one, with recency relative to anchor or cutoff.

    Both models' AUCs are published to ``reports``.
    """
    anchor_features = materialize(
        model_inputs_by_shift(
            *load_warehouse_with_timeline(spark, data_dir), [TRAINING_SHIFT_DAYS, 0]
        )
    )
    cutoff_features = anchor_features.withColumn(
        "days_since_last_order", recency_to_cutoff(SCORING_WINDOWS)
    )
    variants = {"anchor": anchor_features, "cutoff": cutoff_features}
    is_latest_window = col("shift_days") == 0
    candidates = fit_candidates(
        spark,
        [features.filter(~is_latest_window) for features in variants.values()],
        boosting,
    )
    scored_variants = (
        predict(
            candidate.require_model(), features.filter(is_latest_window)
        ).withColumn("recency_from", lit(recency_from))
        for (recency_from, features), candidate in zip(variants.items(), candidates)
    )
    scores = reduce(DataFrame.unionByName, scored_variants)
    publish_report(
        logger, "later_window_auc", exact_auc(scores, ["recency_from"]), reports
    )
    return scores.select(
        "recency_from", "customerid", "days_since_last_order", "target", "probability"
    )


def train_job(
    spark: SparkSession, data_dir: str, boosting: BoostingConfig = BoostingConfig()
) -> DataFrame:
    """Train the next model in the existing registry and return its scores, AUC and active status."""
    storage_dir = scratch_folder(spark, "training")
    registry = ModelStore(spark, storage_dir).registry
    registry.register(read_table(spark, data_dir, "training_runs"))
    run = run_training(
        spark,
        table_path(data_dir, "orders_clean"),
        storage_dir,
        options=TrainingOptions(boosting),
    )
    registry_entry = registry.read().filter(col("model_id") == run.model_id).first()
    return run.candidate.scored().select(
        "customerid",
        "target",
        "held_out",
        "probability",
        lit(registry_entry.model_id).cast(LONG).alias("model_id"),
        lit(registry_entry.roc_auc).cast("double").alias("roc_auc"),
        lit(registry_entry.is_active).alias("is_active"),
    )


def score_job(
    spark: SparkSession, data_dir: str, boosting: BoostingConfig = BoostingConfig()
) -> DataFrame:
    """Train a model without a quality gate and return the stored scores and drift flags of its first scoring run."""
    warehouse_path = table_path(data_dir, "orders_clean")
    storage_dir = scratch_folder(spark, "scoring")
    run_training(
        spark, warehouse_path, storage_dir, options=TrainingOptions(boosting, gate=None)
    )
    run = run_scoring(spark, warehouse_path, storage_dir)
    drift_flags = {
        "drift_detected_mean": lit(run.drift_detected_mean),
        "drift_detected_std": lit(run.drift_detected_std),
    }
    return (
        ModelStore(spark, storage_dir)
        .scores.read(run.run_id)
        .drop("scored_at")
        .withColumns(drift_flags)
    )


def train_and_score_job(
    spark: SparkSession, data_dir: str, boosting: BoostingConfig = BoostingConfig()
) -> DataFrame:
    """Train on the stored feature table and return the stored scores joined with each customer's label."""
    storage_dir = scratch_folder(spark, "scoring")
    run_id = run_train_and_score(
        spark, table_path(data_dir, "orders_clean"), storage_dir, boosting=boosting
    )
    store = ModelStore(spark, storage_dir)
    return (
        store.scores.read(run_id)
        .join(store.labelled.read(), "customerid")
        .select(
            "customerid",
            "target",
            is_held_out(boosting).alias("held_out"),
            "probability",
            "prediction",
            "segment",
        )
    )


def source_to_scores_job(
    spark: SparkSession, data_dir: str, boosting: BoostingConfig = BoostingConfig()
) -> DataFrame:
    """Run the pipeline from raw orders to segments and return each customer's score, spend and order count."""
    storage_dir = scratch_folder(spark, "routine")
    run = run_source_to_scores(
        spark,
        table_path(data_dir, "raw_orders"),
        storage_dir,
        TrainingOptions(boosting, gate=None),
    )
    order_lines = open_warehouse(spark, storage_dir)
    scores = ModelStore(spark, storage_dir).scores.read(run.run_id)
    return scores.join(
        scoring_inputs(order_lines, Timeline.of(order_lines, SCORING_WINDOWS)),
        "customerid",
    ).select(
        "customerid",
        "total_spent_30",
        "total_orders_count",
        "probability",
        "prediction",
        "segment",
    )


def load_and_score_cycle(
    spark: SparkSession, data_dir: str, boosting: BoostingConfig = BoostingConfig()
) -> DataFrame:
    """Load and score after each batch, and return each scoring run's row count, drift flags and mean probability."""
    storage_dir = scratch_folder(spark, "routine")
    runs = run_delivery_cycle(
        read_table(spark, data_dir, "raw_orders"),
        storage_dir,
        TrainingOptions(boosting, gate=None),
    )
    batch_runs = (
        {"batch_no": batch_no, "run_id": run.run_id} for batch_no, run in runs.items()
    )
    store = ModelStore(spark, storage_dir)
    return (
        literal_rows(spark, record(batch_no=INT, run_id=LONG), batch_runs)
        .join(store.scoring_runs.read(), "run_id")
        .join(summarize_probabilities(store.scores.read()), "run_id")
        .select(
            "batch_no",
            "run_id",
            "rows_count",
            "drift_detected_mean",
            "drift_detected_std",
            "mean_probability",
        )
    )


def retrain_on_drift_job(
    spark: SparkSession, data_dir: str, boosting: BoostingConfig = BoostingConfig()
) -> DataFrame:
    """Replay archived runs, retraining on drift, and return each run's model, drift flags and replacement model."""
    storage_dir = scratch_folder(spark, "routine")
    replay_feature_runs(
        read_table(spark, data_dir, "archived_features"),
        storage_dir,
        TrainingOptions(boosting),
    )
    return ModelStore(spark, storage_dir).retraining_runs.read()


def shift_model_comparison(
    spark: SparkSession, data_dir: str, boosting: BoostingConfig = BoostingConfig()
) -> DataFrame:
    """Train and register one model per window shift, and compare each AUC with an order-count baseline."""
    storage_dir = scratch_folder(spark, "training")
    runs = run_shifted_training(
        spark,
        table_path(data_dir, "orders_clean"),
        storage_dir,
        COMPARED_SHIFTS,
        options=TrainingOptions(boosting),
    )
    datasets = reduce(DataFrame.unionByName, (run.candidate.dataset for run in runs))
    held_out = col("held_out")
    split_counts = datasets.groupBy("shift_days").agg(
        count_if(~held_out).alias("train_rows"),
        count_if(held_out).alias("holdout_rows"),
    )
    baseline_auc = exact_auc(
        datasets.filter(held_out), ["shift_days"], score="total_orders_count"
    )
    registered_models = ModelStore(spark, storage_dir).registry.read()
    return (
        registered_models.withColumn("shift_days", col("f_end") - SCORING_WINDOWS.f_end)
        .join(split_counts, "shift_days", "left")
        .join(
            baseline_auc.select("shift_days", col("auc").alias("baseline_auc")),
            "shift_days",
            "left",
        )
        .fillna(0, ["train_rows", "holdout_rows"])
        .select(
            "shift_days",
            "model_version",
            *split_counts.columns[1:],
            "baseline_auc",
            "roc_auc",
            "passed",
            "is_active",
        )
    )
