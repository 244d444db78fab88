"""Streaming inference: score incoming feature rows with a saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderlens.operators.classifier import has_inputs, get_input_names, predict
from orderlens.operators.segments import classify_scores
from orderlens.schemas import (
    ARCHIVED_FEATURES_SCHEMA,
    DOUBLE,
    INT,
    LONG,
    STRING,
    record,
)
from orderlens.settings import DECISION_THRESHOLD, SegmentThresholds, validate_fraction
from orderlens.sources.models import load_model
from orderlens.sources.tables import PartitionedTable
from orderlens.streaming.runner import TriggerOptions, read_file_stream, start_stream

_LIVE_SCORE_SCHEMA = record(
    customerid=LONG, run_id=LONG, probability=DOUBLE, prediction=INT, segment=STRING
)


class ScoreStream:
    """Scores a stream idempotently by writing each micro-batch as one part of each output table."""

    def __init__(self, spark: SparkSession, storage: str):
        self._spark = spark
        self._storage = storage
        self._scores = PartitionedTable(
            spark, f"{storage}/live_scores", _LIVE_SCORE_SCHEMA
        )
        self._set_aside = PartitionedTable(
            spark, f"{storage}/unscorable_rows", ARCHIVED_FEATURES_SCHEMA
        )

    def start(
        self,
        input_dir: str,
        model_path: str,
        threshold: float = DECISION_THRESHOLD,
        segment_thresholds: SegmentThresholds = SegmentThresholds(),
        pace: TriggerOptions = TriggerOptions(),
    ) -> StreamingQuery:
        """Score the feature rows that arrive in ``input_dir``, resuming from the checkpoint."""
        validate_fraction("threshold", threshold)
        model = load_model(self._spark, model_path)
        is_scorable = has_inputs(get_input_names(model))

        def score_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._set_aside.put(batch_df.filter(~is_scorable), batch_id)
            self._scores.put(
                classify_scores(
                    predict(model, batch_df.filter(is_scorable)),
                    threshold,
                    segment_thresholds,
                ),
                batch_id,
            )

        feature_stream = read_file_stream(
            self._spark, input_dir, ARCHIVED_FEATURES_SCHEMA, pace
        )
        return start_stream(feature_stream, score_batch, self._storage, "scoring", pace)

    def scores(self) -> DataFrame:
        """Return all committed scores."""
        return self._scores.read()

    def set_aside(self) -> DataFrame:
        """Return the rows that could not be scored because a model input is null."""
        return self._set_aside.read(self._scores.parts())
