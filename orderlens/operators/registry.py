"""Model registry: versioning, quality gating and active model selection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when

from orderlens.functions.numbers import zero_if_null
from orderlens.functions.scores import passes_gate
from orderlens.operators.ordering import (
    add_cumulative_columns,
    add_sort_position,
    total,
)
from orderlens.settings import AUC_GATE, validate_fraction


def assign_model_versions(
    runs: DataFrame, auc_gate: float | None = AUC_GATE, after_version: int = 0
) -> DataFrame:
    """Version training runs in ``model_id`` order and apply the AUC gate, nulling ``model_path`` on failure."""
    if auc_gate is not None:
        validate_fraction("gate", auc_gate)
    passed = passes_gate(col("roc_auc"), auc_gate)
    numbered_runs = add_cumulative_columns(
        add_sort_position(runs, "model_id"), [], inclusive=True, place=total(lit(1))
    )
    return numbered_runs.select(
        *runs.columns,
        (col("place") + after_version).alias("model_version"),
        passed.alias("passed"),
    ).withColumn("model_path", when(col("passed"), col("model_path")))


def with_active_flag(models: DataFrame) -> DataFrame:
    """Flag only the latest model that passed the gate as active, even if an earlier one scored better."""
    active_id = models.filter("passed").agg(F.max("model_id")).first()[0]
    return models.withColumn("is_active", col("model_id").eqNullSafe(active_id))


def get_next_run_metadata(models: DataFrame, scores: DataFrame) -> DataFrame:
    """Return a single row with the active model, the next model version and the next run ID.

    ``models`` must already be versioned by :func:`assign_model_versions`.
    """
    version = col("model_version")
    model_struct = struct("model_id", "model_version", "model_path", "threshold")
    active_model = max_by(model_struct, when(col("passed"), version))
    metadata = models.unionByName(
        scores.select("run_id"), allowMissingColumns=True
    ).agg(
        active_model.alias("active"),
        (zero_if_null(F.max(version)) + 1).alias("next_model_version"),
        (zero_if_null(F.max("run_id")) + 1).alias("next_run_id"),
    )
    return metadata.select("active.*", "next_model_version", "next_run_id")
