"""Plans for the score history: predictions, segments and purchase outcomes."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, lit, when

from orderlens.functions.scores import is_probability
from orderlens.jobs.model_store import ModelStore
from orderlens.operators import segments
from orderlens.reporting import publish_report
from orderlens.session import scratch_folder
from orderlens.sources.parquet import read_table

logger = logging.getLogger(__name__)


def score_decisions(
    spark: SparkSession, data_dir: str, reports: str | None = None
) -> DataFrame:
    """Return each score's prediction and segment. Models without a valid threshold are published to ``reports``."""
    scores = read_table(spark, data_dir, "customer_scores")
    models = read_table(spark, data_dir, "training_runs")
    models_without_threshold = segments.find_models_without_threshold(scores, models)
    publish_report(
        logger,
        "models_without_threshold",
        models_without_threshold,
        reports,
        logging.WARNING,
    )
    return segments.classify_scores_by_model(scores, models).select(
        "customerid", "run_id", "model_id", "prediction", "segment"
    )


def probability_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, range and mean of each scoring run's probabilities."""
    return segments.summarize_probabilities(
        read_table(spark, data_dir, "customer_scores")
    )


def segment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count, share and mean probability per scoring run and segment."""
    return segments.compute_segment_distribution(
        read_table(spark, data_dir, "customer_scores")
    )


def segment_prediction_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot predictions by segment for each scoring run, as integer percentages."""
    scores = read_table(spark, data_dir, "customer_scores")
    models = read_table(spark, data_dir, "training_runs")
    return segments.pivot_predictions_by_segment(
        segments.classify_scores_by_model(scores, models)
    )


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer segment transitions between consecutive scoring runs."""
    return segments.count_segment_transitions(
        read_table(spark, data_dir, "customer_scores")
    )


def segment_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's buyer count and revenue in the 30 days after scoring."""
    scores = read_table(spark, data_dir, "customer_scores")
    order_lines = read_table(spark, data_dir, "orders_clean")
    return segments.aggregate_purchases_by_segment(scores, order_lines)


def score_history_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate appending the latest run to the history: an interrupted write, two retries, then an empty append."""
    scores = read_table(spark, data_dir, "customer_scores")
    is_latest_run = col("run_id").eqNullSafe(scores.agg(F.max("run_id")).first()[0])
    history = ModelStore(spark, scratch_folder(spark, "scores")).scores
    history.adopt(scores.filter(~is_latest_run))

    latest_scores = scores.filter(is_latest_run)
    run_id = history.next_id()
    history.draft(latest_scores, run_id)
    history.append(latest_scores, run_id)
    history.append(latest_scores, run_id)
    history.append(latest_scores.filter(lit(False)), history.next_id())

    probability = col("probability")
    return (
        history.read()
        .groupBy("run_id", "model_id")
        .agg(
            count("*").alias("row_count"),
            count_distinct("customerid").alias("customers"),
            avg(when(is_probability(probability), probability)).alias(
                "mean_probability"
            ),
        )
    )
