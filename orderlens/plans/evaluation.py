"""Evaluation of stored scores against archived labels, and the model registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderlens.functions.scores import is_held_out, passes_gate, prediction
from orderlens.jobs.model_store import ModelStore
from orderlens.operators import evaluation, registry
from orderlens.operators.segments import count_classes
from orderlens.session import scratch_folder
from orderlens.settings import AUC_GATE
from orderlens.sources.parquet import read_table


def _load_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = read_table(spark, data_dir, "customer_scores")
    labels = read_table(spark, data_dir, "archived_features")
    return evaluation.labelled_scores(scores, labels)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the archived rows in the holdout set: about 20% of customers, deterministic across clusters."""
    archived_features = read_table(spark, data_dir, "archived_features")
    return archived_features.select(
        "customerid", "run_id", is_held_out().alias("held_out")
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per label and per prediction in each run."""
    labels = read_table(spark, data_dir, "archived_features")
    predictions = read_table(spark, data_dir, "customer_scores").withColumn(
        "prediction", prediction()
    )
    return count_classes(labels, "target", "run_id").unionByName(
        count_classes(predictions, "prediction", "run_id")
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scoring run's exact ROC AUC and whether it would pass the quality gate."""
    auc_df = evaluation.exact_auc(_load_labelled_scores(spark, data_dir), ["run_id"])
    return auc_df.drop("auc").withColumn(
        "passed", passes_gate(col("roc_auc"), AUC_GATE)
    )


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC AUC over all its labelled scores in a single pass."""
    return evaluation.approximate_auc(
        _load_labelled_scores(spark, data_dir), ["model_id"]
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and accuracy for each scoring run at the default threshold."""
    return evaluation.class_report(_load_labelled_scores(spark, data_dir), ["run_id"])


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix at thresholds from 0 to 100 percent, in steps of 5."""
    return evaluation.sweep_thresholds(
        _load_labelled_scores(spark, data_dir), ["model_id"]
    )


def model_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version all training runs, apply the quality gate and return the stored registry."""
    registry_table = ModelStore(spark, scratch_folder(spark, "registry")).registry
    registry_table.register(read_table(spark, data_dir, "training_runs"))
    window_columns = ("f_start", "f_end", "t_start", "t_end")
    metadata_columns = (
        "model_id",
        "model_version",
        "model_name",
        "model_path",
        "threshold",
    )
    return registry_table.read().select(
        *metadata_columns, *window_columns, "passed", "is_active"
    )


def active_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active model, the next model version and the next scoring run id."""
    models = registry.assign_model_versions(
        read_table(spark, data_dir, "training_runs")
    )
    return registry.get_next_run_metadata(
        models, read_table(spark, data_dir, "customer_scores")
    )
