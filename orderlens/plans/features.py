"""Orders, customer features and labels from the warehouse."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from orderlens.jobs.feature_tables import (
    refresh_features,
    refresh_labels,
    read_model_inputs,
)
from orderlens.jobs.model_store import ModelStore
from orderlens.operators import features, orders
from orderlens.operators.periods import Timeline, compute_period_coverage
from orderlens.operators.segments import count_classes
from orderlens.reporting import publish_report
from orderlens.session import materialize, scratch_folder
from orderlens.settings import (
    FEATURE_TABLE_WINDOWS,
    SCORING_WINDOWS,
    TRAINING_SHIFT_DAYS,
    TRAINING_WINDOWS,
    WindowConfig,
)
from orderlens.sources.parquet import read_table

logger = logging.getLogger(__name__)

BACKFILL_SHIFTS = (0, 30, 60, 90, 120)


def load_warehouse_with_timeline(
    spark: SparkSession, data_dir: str, window_config: WindowConfig = SCORING_WINDOWS
) -> tuple[DataFrame, Timeline]:
    """Load the warehouse lines from ``data_dir`` and build a timeline anchored at the latest invoice date."""
    lines = read_table(spark, data_dir, "orders_clean")
    return lines, Timeline.of(lines, window_config)


def window_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bounds and data volume of the feature and label windows for training and scoring."""
    lines, scoring_timeline = load_warehouse_with_timeline(spark, data_dir)
    training_timeline = scoring_timeline.shifted(TRAINING_SHIFT_DAYS)
    periods = {
        "train_features": training_timeline.window,
        "train_label": training_timeline.label,
        "score_features": scoring_timeline.window,
        "score_label": scoring_timeline.label,
    }
    return compute_period_coverage(lines, periods)


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lifetime and feature-window totals of each order before the scoring cutoff."""
    return orders.aggregate_orders_before_cutoff(
        *load_warehouse_with_timeline(spark, data_dir)
    ).drop("last_time")


def order_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order in the scoring window with the customer's previous order and the gap in days."""
    return orders.compute_order_gaps(*load_warehouse_with_timeline(spark, data_dir))


def lifetime_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's tenure, order count and spend up to the scoring cutoff."""
    return features.lifetime_totals(*load_warehouse_with_timeline(spark, data_dir))


def scoring_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 15 features for each customer in the scoring window, which must not be empty."""
    lines, timeline = load_warehouse_with_timeline(spark, data_dir)
    features.require_customers(lines, timeline)
    return features.customer_features(lines, timeline)


def training_dataset(
    spark: SparkSession, data_dir: str, reports: str | None = None
) -> DataFrame:
    """Compute the 15 features and label per customer in the training window. Publish label counts to ``reports``."""
    lines, timeline = load_warehouse_with_timeline(spark, data_dir, TRAINING_WINDOWS)
    features.require_customers(lines, timeline)
    dataset = materialize(
        features.with_label(
            features.customer_features(lines, timeline), lines, timeline
        )
    )
    publish_report(logger, "class_balance", count_classes(dataset, "target"), reports)
    return dataset


def customer_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and return the feature table, with rounded values and recency measured to the cutoff."""
    store = ModelStore(spark, scratch_folder(spark, "features"))
    refresh_features(
        store, *load_warehouse_with_timeline(spark, data_dir, FEATURE_TABLE_WINDOWS)
    )
    return store.features.read()


def forward_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature table's model inputs with labels from the 30 days after its cutoff."""
    store = ModelStore(spark, scratch_folder(spark, "features"))
    lines, timeline = load_warehouse_with_timeline(
        spark, data_dir, FEATURE_TABLE_WINDOWS.labelled_after_cutoff(horizon_days=30)
    )
    refresh_features(store, lines, timeline)
    refresh_labels(store, lines, timeline)
    return read_model_inputs(store)


def feature_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill point-in-time model inputs and their labels at five historical cutoffs."""
    return features.model_inputs_by_shift(
        *load_warehouse_with_timeline(spark, data_dir), BACKFILL_SHIFTS
    )
