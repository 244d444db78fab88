"""Test training and scoring jobs on shared storage: the AUC gate, model registry, retries and validation."""

from pathlib import Path

import pytest
from pyspark.ml.classification import GBTClassifier

from orderlens.errors import MissingFeaturesError, MissingModelError
from orderlens.jobs.model_store import HistoryTable, ModelStore
from orderlens.jobs.retrain import run_score_and_retrain
from orderlens.jobs.score import run_scoring
from orderlens.jobs.train import TrainingOptions, fit_candidates, run_training
from orderlens.operators.classifier import predict
from orderlens.schemas import LABELLED_FEATURES_SCHEMA, TRAINING_RUN_SCHEMA
from orderlens.settings import BoostingConfig, SegmentThresholds, WindowConfig
from orderlens.sources.models import load_model
from orderlens.sources.parquet import read_table, table_path
from tests.support.brute_force import auc
from tests.support.builders import make_df, collect_sorted_tuples

FAST_BOOSTING = BoostingConfig(trees=2)


@pytest.fixture(scope="module")
def warehouse(small_dir):
    return table_path(small_dir, "orders_clean")


@pytest.fixture(scope="module")
def trained(spark, warehouse, tmp_path_factory):
    """Return a storage path where model 1 (recency measured at the cutoff) passed the AUC gate and model 2 failed."""
    storage = str(tmp_path_factory.mktemp("models"))
    cutoff_recency_config = WindowConfig(recency_from="cutoff").shifted(60)
    run_training(
        spark,
        warehouse,
        storage,
        cutoff_recency_config,
        TrainingOptions(FAST_BOOSTING, gate=0.5, threshold=0.3),
    )
    run_training(
        spark, warehouse, storage, options=TrainingOptions(FAST_BOOSTING, gate=1.0)
    )
    return storage


def training_runs(spark, auc_by_model, **overrides):
    runs = (
        {"model_id": model_id, "model_path": f"m{model_id}", "roc_auc": roc_auc}
        | overrides
        for model_id, roc_auc in auc_by_model.items()
    )
    return make_df(spark, TRAINING_RUN_SCHEMA, runs)


def test_failed_model_gets_version_and_baseline_but_is_not_saved_or_activated(
    spark, trained
):
    store = ModelStore(spark, trained)

    assert collect_sorted_tuples(
        store.registry.read(),
        "model_version",
        "f_start",
        "threshold",
        "passed",
        "is_active",
    ) == [
        (1, 120, 0.3, True, True),
        (2, 120, 0.5, False, False),
    ]
    assert [f"file:{path}" for path in Path(store.model_folder).iterdir()] == [
        store.registry.active().model_path
    ]
    assert collect_sorted_tuples(
        store.baselines.read().groupBy("model_id").count()
    ) == [(1, 6), (2, 6)]
    subject_counts = dict(
        collect_sorted_tuples(
            store.metrics.read(2)
            .select("report", "subject")
            .distinct()
            .groupBy("report")
            .count()
        )
    )
    assert subject_counts == {"class_balance": 2, "classification": 4, "importance": 6}


def test_interrupted_scoring_run_is_retried_idempotently_with_same_id(
    spark, warehouse, trained, monkeypatch
):
    store = ModelStore(spark, trained)
    training_window = WindowConfig().shifted(60)
    with monkeypatch.context() as patch:
        patch.setattr(HistoryTable, "put", HistoryTable.draft)
        run_scoring(spark, warehouse, trained)
    assert store.scores.read().isEmpty()

    run = run_scoring(spark, warehouse, trained, training_window)
    assert run_scoring(spark, warehouse, trained, run_id=1) == run
    assert (
        run.run_id,
        run.model_id,
        run.drift_detected_mean,
        run.drift_detected_std,
    ) == (1, 1, False, False)
    score_count = store.scores.read().count()
    assert collect_sorted_tuples(
        store.scoring_runs.read(), "run_id", "f_start", "rows_count"
    ) == [(1, 120, score_count)]
    assert (
        collect_sorted_tuples(store.drift.read(), "run_id", "mean_diff_pct", "is_drift")
        == [(1, 0, False)] * 6
    )
    assert store.scores.read().filter("prediction != int(probability >= 0.3)").isEmpty()


def test_predict_error_lists_missing_features(spark, trained):
    model = load_model(spark, ModelStore(spark, trained).registry.active().model_path)

    with pytest.raises(MissingFeaturesError, match="avg_order_30, total_orders_count"):
        predict(
            model,
            make_df(spark, LABELLED_FEATURES_SCHEMA, []).drop(
                "avg_order_30", "total_orders_count"
            ),
        )


def test_scoring_requires_active_saved_model_with_valid_threshold(
    spark, warehouse, trained, storage
):
    registry = ModelStore(spark, storage).registry
    with pytest.raises(MissingModelError, match="no model is active"):
        run_scoring(spark, warehouse, storage)

    registry.register(training_runs(spark, {1: 0.9}, threshold=0.5))
    with pytest.raises(MissingModelError, match="no saved model at m1"):
        run_scoring(spark, warehouse, storage)

    saved_model_path = ModelStore(spark, trained).registry.active().model_path
    registry.register(
        training_runs(spark, {2: 0.9}, threshold=1.5, model_path=saved_model_path)
    )
    with pytest.raises(ValueError, match="threshold"):
        run_scoring(spark, warehouse, storage)


def test_retraining_run_evaluates_stored_scores_and_is_idempotent(
    spark, small_dir, storage
):
    archive_df = read_table(spark, small_dir, "archived_features")
    store = ModelStore(spark, storage)
    first, second, rerun = (
        run_score_and_retrain(
            archive_df.filter(f"run_id = {run_id}"),
            storage,
            run_id,
            TrainingOptions(FAST_BOOSTING, gate=None),
        )
        for run_id in (1, 8, 8)
    )
    scored_rows = (
        store.scores.read().join(archive_df, ["run_id", "customerid"]).collect()
    )

    assert (
        first.model_id,
        first.new_model_id,
        second.model_id,
        second.new_model_id,
    ) == (None, 1, 1, 2)
    assert (second.rows_count, second.score_auc) == (
        len(scored_rows),
        round(auc(scored_rows), 4),
    )
    assert rerun == second and store.registry.read().count() == 2


def test_passing_model_replaces_active_model_with_higher_auc(spark, storage):
    registry = ModelStore(spark, storage).registry
    for auc_by_model in ({1: 0.9}, {1: 0.9, 4: 0.7}, {5: 0.6999}):
        registry.register(training_runs(spark, auc_by_model))

    registered = collect_sorted_tuples(
        registry.read(), "model_version", "model_path", "is_active"
    )
    assert registered == [(1, "m1", False), (2, "m4", True), (3, None, False)]
    with pytest.raises(ValueError, match="gate"):
        registry.register(training_runs(spark, {6: 0.9}), gate=1.1)


@pytest.mark.parametrize("share", [-0.1, 1.1, float("nan")])
def test_rejects_thresholds_outside_unit_interval(share):
    for config_cls, field_name in (
        (TrainingOptions, "gate"),
        (TrainingOptions, "threshold"),
        (SegmentThresholds, "high"),
    ):
        with pytest.raises(ValueError):
            config_cls(**{field_name: share})


def test_concurrent_fits_split_available_cores(spark, small_dir, monkeypatch):
    partition_counts = []
    original_fit = GBTClassifier.fit

    def fit_spy(estimator, df):
        partition_counts.append(df.rdd.getNumPartitions())
        return original_fit(estimator, df)

    monkeypatch.setattr(GBTClassifier, "fit", fit_spy)
    monkeypatch.setattr(
        "orderlens.operators.classifier._CELLS_PER_TASK", (1, 1_000_000)
    )
    fit_candidates(
        spark, [read_table(spark, small_dir, "archived_features")] * 2, FAST_BOOSTING
    )

    assert partition_counts == [(spark.sparkContext.defaultParallelism + 1) // 2] * 2
