"""Save and load fitted models."""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from orderlens.errors import MissingModelError
from orderlens.sources.filesystem import exists, qualify_path


def save_model(
    spark: SparkSession, model: PipelineModel, models_dir: str, model_id: int
) -> str:
    """Save a model, including its input column names, to a path unique to this version and attempt."""
    path = qualify_path(spark, f"{models_dir}/model-{model_id}-{uuid.uuid4().hex[:8]}")
    model.save(path)
    return path


def load_model(spark: SparkSession, path: str | None) -> PipelineModel:
    """Load a saved model."""
    if not path or not exists(spark, f"{path}/metadata"):
        raise MissingModelError(f"there is no saved model at {path}")
    return PipelineModel.load(path)
