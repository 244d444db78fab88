"""Refresh the feature and label tables, then train and score a model directly from them."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from orderlens.errors import EmptyInputError
from orderlens.jobs.model_store import ModelStore
from orderlens.jobs.sales_store import open_warehouse
from orderlens.jobs.score import build_score_rows
from orderlens.jobs.train import TrainingOptions, fit_candidate, register_candidate
from orderlens.operators.features import customer_features, with_label
from orderlens.operators.periods import Timeline
from orderlens.schemas import MODEL_INPUTS
from orderlens.settings import (
    FEATURE_TABLE_WINDOWS,
    BoostingConfig,
    SegmentThresholds,
    WindowConfig,
)

logger = logging.getLogger(__name__)


def refresh_features(store: ModelStore, lines_df: DataFrame, timeline: Timeline) -> int:
    """Overwrite the feature table and return its row count."""
    row_count = store.features.replace(
        customer_features(lines_df, timeline, rounded=True)
    )
    logger.info("the feature table holds %d customers", row_count)
    return row_count


def refresh_labels(store: ModelStore, lines_df: DataFrame, timeline: Timeline) -> int:
    """Overwrite the labelled table with the stored features and their labels, and return its row count."""
    row_count = store.labelled.replace(
        with_label(store.features.read(), lines_df, timeline)
    )
    logger.info("the labelled table holds %d customers", row_count)
    return row_count


def read_model_inputs(store: ModelStore) -> DataFrame:
    """Read the customer ID, model inputs and label from the labelled table, which must not be empty."""
    inputs_df = store.labelled.read().select("customerid", *MODEL_INPUTS, "target")
    if inputs_df.isEmpty():
        raise EmptyInputError("the labelled feature table is empty")
    return inputs_df


def run_train_and_score(
    spark: SparkSession,
    warehouse: str,
    storage: str,
    windows: WindowConfig = FEATURE_TABLE_WINDOWS,
    boosting: BoostingConfig = BoostingConfig(),
    thresholds: SegmentThresholds = SegmentThresholds(),
) -> int:
    """Rebuild the feature and label tables, train a model, score the same customers and return the run ID.

    No AUC gate is applied, so the model always becomes the active model in ``storage``.
    """
    store = ModelStore(spark, storage)
    lines_df = open_warehouse(spark, warehouse)
    timeline = Timeline.of(lines_df, windows)
    refresh_features(store, lines_df, timeline)
    refresh_labels(store, lines_df, timeline)

    options = TrainingOptions(boosting, gate=None)
    candidate = fit_candidate(read_model_inputs(store), boosting)
    model_id = register_candidate(store, candidate, windows, options).model_id
    run_id = store.scores.next_id()
    scores_df = build_score_rows(
        candidate.require_model(),
        candidate.dataset,
        model_id,
        options.threshold,
        thresholds,
    )
    store.scores.put(scores_df, run_id)
    return run_id
