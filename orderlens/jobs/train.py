"""Training: fit a repeat-purchase model, evaluate it on held-out customers, and register it."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from orderlens.errors import EmptyInputError
from orderlens.functions.scores import is_held_out
from orderlens.functions.times import timestamp_ntz_literal, utc_now
from orderlens.jobs.model_store import ModelStore
from orderlens.jobs.sales_store import open_warehouse
from orderlens.operators.classifier import (
    fit_classifier,
    get_feature_importances,
    predict,
    split_labelled,
)
from orderlens.operators.evaluation import class_report, exact_auc
from orderlens.operators.features import (
    model_inputs,
    model_inputs_by_shift,
    require_customers,
)
from orderlens.operators.frames import literal_rows
from orderlens.operators.periods import Timeline
from orderlens.operators.profile import compute_exact_profile
from orderlens.operators.segments import count_classes
from orderlens.reporting import log_report
from orderlens.schemas import TRAINING_RUN_SCHEMA
from orderlens.session import materialize
from orderlens.settings import (
    AUC_GATE,
    DECISION_THRESHOLD,
    TRAINING_WINDOWS,
    BoostingConfig,
    WindowConfig,
    validate_fraction,
)
from orderlens.sources.models import save_model

logger = logging.getLogger(__name__)

MODEL_NAME = "boosted_trees"
CONCURRENT_FITS = 10


@dataclass(frozen=True)
class TrainingOptions:
    """Boosting hyperparameters, the minimum AUC (``None`` disables the gate), and the decision threshold."""

    boosting: BoostingConfig = BoostingConfig()
    gate: float | None = AUC_GATE
    threshold: float = DECISION_THRESHOLD

    def __post_init__(self) -> None:
        validate_fraction("threshold", self.threshold)
        if self.gate is not None:
            validate_fraction("gate", self.gate)


@dataclass(frozen=True)
class Candidate:
    """A labelled dataset, the model fitted on its training split, and that model's holdout AUC.

    ``model`` is ``None`` without training rows. ``roc_auc`` is ``None`` unless the holdout contains both classes.
    """

    dataset: DataFrame
    model: PipelineModel | None
    roc_auc: float | None

    def require_model(self) -> PipelineModel:
        """Return the model, or raise :class:`EmptyInputError` if none was fitted."""
        if self.model is None:
            raise EmptyInputError("there are no rows to train on")
        return self.model

    def scored(self) -> DataFrame:
        """Return the dataset with the ``held_out`` flag and the predicted ``probability``."""
        return predict(self.require_model(), self.dataset)

    def metrics(self) -> DataFrame:
        """Return the class balance, holdout classification report and feature importances in long format."""
        reports = [
            _report_to_metrics(
                "class_balance", count_classes(self.dataset, "target").drop("kind")
            )
        ]
        if self.model is not None:
            reports.append(
                _report_to_metrics(
                    "classification", class_report(self.scored().filter("held_out"))
                )
            )
            reports.append(
                _report_to_metrics(
                    "importance",
                    get_feature_importances(self.dataset.sparkSession, self.model),
                )
            )
        return reduce(DataFrame.unionByName, reports)


def _report_to_metrics(name: str, report: DataFrame) -> DataFrame:
    subject_column, *metric_columns = report.columns
    metrics = report.withColumnRenamed(subject_column, "subject").unpivot(
        "subject", metric_columns, "metric", "value"
    )
    return metrics.withColumn("report", lit(name))


@dataclass(frozen=True)
class TrainingRun:
    """A registered candidate. If ``passed`` is true, it was promoted to the active model."""

    model_id: int
    passed: bool
    candidate: Candidate


def fit_candidate(
    dataset: DataFrame,
    boosting: BoostingConfig = BoostingConfig(),
    cores: int | None = None,
) -> Candidate:
    """Fit a model on the training split and evaluate it on the holdout split."""
    dataset = materialize(dataset.withColumn("held_out", is_held_out(boosting)))
    train_df, holdout_df = split_labelled(dataset, boosting)
    if train_df.isEmpty():
        return Candidate(dataset, None, None)
    model = fit_classifier(train_df, boosting, cores=cores)
    return Candidate(
        dataset, model, exact_auc(predict(model, holdout_df)).first().roc_auc
    )


def fit_candidates(
    spark: SparkSession,
    datasets: Sequence[DataFrame],
    boosting: BoostingConfig = BoostingConfig(),
) -> list[Candidate]:
    """Fit several candidates concurrently. Boosting runs many short Spark jobs, which overlap well.

    Cores are divided among the fits. If each partitioned its data for all cores, task launch overhead would dominate.
    """
    concurrency = max(min(len(datasets), CONCURRENT_FITS), 1)
    cores_per_fit = math.ceil(spark.sparkContext.defaultParallelism / concurrency)
    with ThreadPoolExecutor(CONCURRENT_FITS) as pool:
        futures = [
            pool.submit(
                inheritable_thread_target(spark)(fit_candidate),
                dataset,
                boosting,
                cores_per_fit,
            )
            for dataset in datasets
        ]
        return [future.result() for future in futures]


def register_candidate(
    store: ModelStore,
    candidate: Candidate,
    windows: WindowConfig | None,
    options: TrainingOptions,
) -> TrainingRun:
    """Save the model if it passes the AUC gate, always write its baseline and metrics, and register it last."""
    spark = candidate.dataset.sparkSession
    model_id = store.registry.next_model_id()
    passed = options.gate is None or (
        candidate.roc_auc is not None and candidate.roc_auc >= options.gate
    )
    run = {
        "model_id": model_id,
        "model_name": MODEL_NAME,
        "model_path": (
            save_model(spark, candidate.require_model(), store.model_folder, model_id)
            if passed
            else None
        ),
        "threshold": options.threshold,
        "roc_auc": candidate.roc_auc,
        "created_at": utc_now(),
        **(asdict(windows) if windows else {}),
    }
    store.baselines.put(compute_baseline(candidate.dataset), model_id)
    store.metrics.put(candidate.metrics(), model_id)
    store.registry.register(
        literal_rows(spark, TRAINING_RUN_SCHEMA, [run]), options.gate
    )
    logger.info(
        "registered model %d: hold-out AUC %s, passed %s",
        model_id,
        candidate.roc_auc,
        passed,
    )
    log_report(
        logger,
        "metric",
        store.metrics.read(model_id).orderBy("report", "subject", "metric"),
    )
    return TrainingRun(model_id, passed, candidate)


def compute_baseline(dataset: DataFrame) -> DataFrame:
    """Compute the baseline feature statistics for drift detection, including holdout rows."""
    return compute_exact_profile(dataset).withColumn(
        "created_at", timestamp_ntz_literal(utc_now())
    )


def run_training(
    spark: SparkSession,
    warehouse_path: str,
    storage: str,
    windows: WindowConfig = TRAINING_WINDOWS,
    options: TrainingOptions = TrainingOptions(),
) -> TrainingRun:
    """Train and register a model. If it fails the AUC gate, the active model is unchanged.

    Raises:
        EmptyInputError: if the feature window has no customers to train on.
    """
    lines = open_warehouse(spark, warehouse_path)
    timeline = Timeline.of(lines, windows)
    require_customers(lines, timeline)
    candidate = fit_candidate(model_inputs(lines, timeline), options.boosting)
    candidate.require_model()
    return register_candidate(ModelStore(spark, storage), candidate, windows, options)


def run_shifted_training(
    spark: SparkSession,
    warehouse_path: str,
    storage: str,
    shifts: Sequence[int],
    windows: WindowConfig = WindowConfig(),
    options: TrainingOptions = TrainingOptions(),
) -> list[TrainingRun]:
    """Train one model per window shift and register the models in the order given."""
    lines = open_warehouse(spark, warehouse_path)
    inputs = materialize(
        model_inputs_by_shift(lines, Timeline.of(lines, windows), shifts)
    )
    datasets = [inputs.filter(col("shift_days") == shift) for shift in shifts]
    store = ModelStore(spark, storage)
    return [
        register_candidate(store, candidate, windows.shifted(shift), options)
        for shift, candidate in zip(
            shifts, fit_candidates(spark, datasets, options.boosting)
        )
    ]
