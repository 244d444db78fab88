"""End-to-end load, training and scoring pipelines. Stages exchange data only through storage."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from orderlens.errors import EmptyInputError
from orderlens.jobs.load import LoadOptions, replay_deliveries, run_load
from orderlens.jobs.score import ScoringRun, run_scoring
from orderlens.jobs.train import TrainingOptions, run_training

logger = logging.getLogger(__name__)


def run_source_to_scores(
    spark: SparkSession,
    source: str | DataFrame,
    storage: str,
    training_options: TrainingOptions = TrainingOptions(),
    load_options: LoadOptions = LoadOptions(),
) -> ScoringRun:
    """Load a source, train on the warehouse, and score it. A failed stage aborts the pipeline."""
    run_load(spark, source, storage, load_options)
    run_training(spark, storage, storage, options=training_options)
    return run_scoring(spark, storage, storage)


def run_delivery_cycle(
    deliveries: DataFrame,
    storage: str,
    training_options: TrainingOptions = TrainingOptions(),
) -> dict[int, ScoringRun]:
    """Load and score each delivery, training a single model after the first load.

    Returns the scoring runs keyed by ``batch_no``. Batches with no customers to score are omitted.
    """
    spark = deliveries.sparkSession
    runs = {}
    for index, (batch_no, _) in enumerate(replay_deliveries(deliveries, storage)):
        if index == 0:
            run_training(spark, storage, storage, options=training_options)
        try:
            runs[batch_no] = run_scoring(spark, storage, storage)
        except EmptyInputError as error:
            logger.warning("nothing is scored after batch %d: %s", batch_no, error)
    return runs
