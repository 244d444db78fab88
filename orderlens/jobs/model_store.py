"""Storage for the model registry, metrics, baselines, scores, drift and scoring runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from orderlens.errors import MissingModelError
from orderlens.operators.alignment import conform_to_schema
from orderlens.operators.frames import first_per_key
from orderlens.operators.registry import assign_model_versions, with_active_flag
from orderlens.schemas import (
    BASELINE_SCHEMA,
    CUSTOMER_FEATURES_SCHEMA,
    CLASSIFIED_SCORE_SCHEMA,
    FEATURE_DRIFT_SCHEMA,
    LABELLED_FEATURES_SCHEMA,
    MODEL_METRIC_SCHEMA,
    REGISTERED_MODEL_SCHEMA,
    RETRAINING_RECORD_SCHEMA,
    SCORING_RECORD_SCHEMA,
    TRAINING_RUN_SCHEMA,
)
from orderlens.settings import AUC_GATE
from orderlens.sources.tables import (
    StagedPart,
    UpsertTable,
    PartitionedTable,
    OverwriteTable,
)


class ModelRegistry:
    """Registry of all training runs, whether or not they passed the AUC gate. At most one model is active."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = OverwriteTable(spark, path, REGISTERED_MODEL_SCHEMA)

    def read(self) -> DataFrame:
        """Return all registered models."""
        return self._table.read()

    def next_model_id(self) -> int:
        """Return the highest model ID plus one, or 1 if the registry is empty."""
        return (self.read().agg(F.max("model_id")).first()[0] or 0) + 1

    def register(self, runs_df: DataFrame, gate: float | None = AUC_GATE) -> None:
        """Register training runs newer than the existing ones. If ``gate`` is None, every run passes."""
        existing_df = self.read()
        new_df = assign_model_versions(
            conform_to_schema(runs_df, TRAINING_RUN_SCHEMA).join(
                existing_df, "model_id", "left_anti"
            ),
            gate,
            existing_df.count(),
        )
        self._table.replace(
            with_active_flag(existing_df.drop("is_active").unionByName(new_df))
        )

    def active(self) -> Row:
        """Return the registry record of the active model, which is used for scoring."""
        model = self.read().filter("is_active").first()
        if model is None:
            raise MissingModelError(
                "no model is active; train one that passes the gate"
            )
        return model


class HistoryTable:
    """An append-only table that commits the rows for each ID atomically.

    Each ID has its own partition, so the next ID can be found without reading any rows. Imported rows are
    stored separately in a single partition, numbered by their highest ID.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        id_column: str,
        *keys: str,
    ):
        self._table = PartitionedTable(spark, path, schema)
        self._adopted = PartitionedTable(spark, f"{path}_adopted", schema)
        self._id_column = id_column
        self._keys = keys

    def adopt(self, df: DataFrame) -> None:
        """Import external rows into an empty history table, preserving their IDs."""
        if self._table.parts() or self._adopted.parts():
            raise ValueError(f"{self._table.path} already holds rows")
        max_id = df.agg(F.max(self._id_column)).first()[0]
        if max_id is not None:
            self._adopted.put(df, max_id)

    def next_id(self) -> int:
        """Return the highest stored ID plus one, or 1 if there is none."""
        return max([*self._adopted.parts(), *self._table.parts()], default=0) + 1

    def holds(self, id_value: int) -> bool:
        """Return whether this exact ID is stored. False for an interrupted run, even if later IDs exist."""
        if id_value in self._table.parts():
            return True
        return (
            any(max_id >= id_value for max_id in self._adopted.parts())
            and not self.read(id_value).isEmpty()
        )

    def draft(self, df: DataFrame, id_value: int) -> StagedPart:
        """Deduplicate rows by key and stage them under an ID without committing."""
        tagged_df = conform_to_schema(
            df.withColumn(self._id_column, lit(id_value)), self._table.schema
        )
        return self._table.draft(
            first_per_key(tagged_df, self._keys, tagged_df.columns), id_value
        )

    def append(self, df: DataFrame, id_value: int) -> None:
        """Append rows under an ID idempotently. No-op if the input is empty or the ID already exists."""
        if not self.holds(id_value) and not df.isEmpty():
            self.put(df, id_value)

    def put(self, df: DataFrame, id_value: int) -> None:
        """Write rows under an ID, overwriting any left by an incomplete job."""
        self._table.commit(self.draft(df, id_value))

    def read(self, id_value: int | None = None) -> DataFrame:
        """Read the full history, or the rows for one ID by scanning only the partition that can contain them."""
        if id_value is None:
            return self._adopted.read().union(self._table.read())
        if id_value in self._table.parts():
            return self._table.read([id_value])
        return self._adopted.read().filter(col(self._id_column) == id_value)


class ModelStore:
    """The tables and model artifacts that training and scoring persist under a storage location."""

    def __init__(self, spark: SparkSession, storage: str):
        self.model_folder = f"{storage}/models"
        self.registry = ModelRegistry(spark, f"{storage}/model_registry")
        self.baselines = HistoryTable(
            spark,
            f"{storage}/model_baselines",
            BASELINE_SCHEMA,
            "model_id",
            "feature_name",
        )
        self.metrics = HistoryTable(
            spark,
            f"{storage}/model_metrics",
            MODEL_METRIC_SCHEMA,
            "model_id",
            "subject",
            "metric",
        )
        self.drift = HistoryTable(
            spark,
            f"{storage}/feature_drift",
            FEATURE_DRIFT_SCHEMA,
            "run_id",
            "feature_name",
        )
        self.scores = HistoryTable(
            spark,
            f"{storage}/customer_scores",
            CLASSIFIED_SCORE_SCHEMA,
            "run_id",
            "customerid",
        )
        self.scoring_runs = UpsertTable(
            spark, f"{storage}/scoring_runs", SCORING_RECORD_SCHEMA, ["run_id"]
        )
        self.retraining_runs = HistoryTable(
            spark,
            f"{storage}/retraining_runs",
            RETRAINING_RECORD_SCHEMA,
            "run_id",
            "run_id",
        )
        self.features = OverwriteTable(
            spark, f"{storage}/customer_features", CUSTOMER_FEATURES_SCHEMA
        )
        self.labelled = OverwriteTable(
            spark, f"{storage}/labelled_features", LABELLED_FEATURES_SCHEMA
        )
