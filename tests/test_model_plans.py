"""Test model plan invariants. Most tests use fewer trees and a higher learning rate to keep training fast."""

import math
import re
import statistics
from collections import defaultdict
from itertools import pairwise

import pytest

from orderlens.errors import EmptyInputError
from orderlens.operators.classifier import loss_curve, predict
from orderlens.plans import drift_sql, evaluation_sql, features_sql, models, staging_sql
from orderlens.plans.streams import stream_score_customers
from orderlens.schemas import MODEL_INPUTS
from orderlens.settings import BoostingConfig
from tests.support.brute_force import auc
from tests.support.builders import (
    make_raw_line,
    make_warehouse_line,
    read_table_rows,
    collect_sorted_tuples,
    write_table,
)
from tests.support.compare import run_sql
from tests.support.sessions import run_concurrently

FAST_BOOSTING = BoostingConfig(trees=6, learning_rate=0.2)


def index_by_keys(rows, *keys):
    return {tuple(row[key] for key in keys): row for row in rows}


def get_reference_rows(sql, data_dir, *keys):
    return index_by_keys(run_sql(sql, data_dir).to_pylist(), *keys)


def assert_scores_consistent(rows):
    for row in rows:
        assert 0 <= row.probability <= 1 and row.prediction == (row.probability >= 0.5)
        assert row.segment == (
            "high"
            if row.probability >= 0.7
            else "medium" if row.probability >= 0.4 else "low"
        )


def assert_auc_meets_baseline(scores, dataset, tolerance, *keys):
    scores_by_key = index_by_keys(scores, *keys)
    joined = [
        row | {"probability": scores_by_key[key].probability}
        for key, row in dataset.items()
    ]
    assert auc(joined) >= auc(joined, "total_orders_count") - tolerance


@pytest.fixture(scope="module")
def archive(small_dir):
    """Group archived rows into scorable, training and holdout sets, each keyed by customer and run."""
    split_assignments = get_reference_rows(
        evaluation_sql.HOLDOUT_SPLIT, small_dir, "customerid", "run_id"
    )
    groups = defaultdict(dict)
    for key, row in index_by_keys(
        read_table_rows(small_dir, "archived_features"), "customerid", "run_id"
    ).items():
        if all(row[name] is not None for name in MODEL_INPUTS):
            groups["scorable"][key] = row
            if row["target"] in (0, 1):
                groups["holdout" if split_assignments[key]["held_out"] else "training"][
                    key
                ] = row
    return groups


@pytest.fixture(scope="module")
def reports(tmp_path_factory):
    return str(tmp_path_factory.mktemp("reports"))


@pytest.fixture(scope="module")
def slow(spark, small_dir, medium_dir, reports):
    """Run the slowest plans concurrently and return a function that looks up a result by name."""
    plan_runners = {
        "archive_model": lambda session: models.archive_model(
            session, small_dir, BoostingConfig()
        ),
        "train_job": lambda session: models.train_job(session, medium_dir).collect(),
        "score_job": lambda session: models.score_job(session, medium_dir).collect(),
        "shifts": lambda session: models.shift_model_comparison(
            session, medium_dir, FAST_BOOSTING
        ).collect(),
        "source_to_scores": lambda session: models.source_to_scores_job(
            session, small_dir, FAST_BOOSTING
        ).collect(),
        "out_of_time": lambda session: models.out_of_time_validation(
            session, small_dir, FAST_BOOSTING, reports
        ).collect(),
        "train_and_score": lambda session: models.train_and_score_job(
            session, small_dir, FAST_BOOSTING
        ).collect(),
    }
    futures = run_concurrently(spark, plan_runners)
    return lambda name: futures[name].result()


@pytest.fixture
def full_size(slow):
    """Return the default-config model fitted on the archived features, with its training and holdout sets."""
    return slow("archive_model")


def test_default_model_meets_baseline_auc_on_training_set(full_size, archive):
    model, training_df, _ = full_size

    assert_auc_meets_baseline(
        predict(model, training_df).collect(),
        archive["training"],
        0.03,
        "customerid",
        "run_id",
    )


def test_default_model_loss_falls_below_base_rate_loss(full_size, archive):
    losses = [
        loss
        for _, loss in collect_sorted_tuples(
            loss_curve(*full_size), "tree_count", "train_loss"
        )
    ]
    base_rate = statistics.mean(row["target"] for row in archive["training"].values())

    assert len(losses) == 200 and all(
        0 <= later <= earlier + 0.01 for earlier, later in pairwise(losses)
    )
    assert losses[-1] <= min(
        losses[0],
        -base_rate * math.log(base_rate) - (1 - base_rate) * math.log(1 - base_rate),
    )


def test_default_model_probability_exceeds_1e_15_for_any_input(full_size):
    gbt_model = full_size[0].stages[-1]
    leaves_per_tree = (
        re.findall(r"Predict: (\S+)", tree.toDebugString) for tree in gbt_model.trees
    )
    max_abs_leaf_values = (
        max(abs(float(leaf)) for leaf in leaves) for leaves in leaves_per_tree
    )
    max_margin = math.sumprod(gbt_model.treeWeights, max_abs_leaf_values)

    assert 1 / (1 + math.exp(2 * max_margin)) > 1e-15


def test_default_model_meets_baseline_auc_and_is_calibrated_on_holdout(
    spark, small_dir, archive, full_size, monkeypatch
):
    monkeypatch.setattr(models, "archive_model", lambda *_: full_size)
    rows = models.train_classifier(spark, small_dir).collect()

    assert len(rows) == len(archive["holdout"])
    assert_auc_meets_baseline(rows, archive["holdout"], 0.03, "customerid", "run_id")
    assert abs(sum(row.probability - row.target for row in rows)) <= 0.06 * len(rows)


def test_model_is_independent_of_holdout_labels_and_row_order(
    spark, small_dir, archive, tmp_path
):
    flipped_holdout = [
        row | {"target": 1 - row["target"]} for row in archive["holdout"].values()
    ]
    write_table(
        tmp_path,
        "archived_features",
        [*flipped_holdout, *reversed(archive["training"].values())],
    )
    original, altered = (
        collect_sorted_tuples(
            models.train_classifier(spark, data_dir, FAST_BOOSTING).drop("target")
        )
        for data_dir in (small_dir, str(tmp_path))
    )

    assert original == altered


def test_importances_sum_to_one_and_constant_feature_has_zero_importance(
    spark, archive, tmp_path
):
    constant_feature_rows = (
        row | {"unique_products_30": 4} for row in archive["scorable"].values()
    )
    write_table(tmp_path, "archived_features", constant_feature_rows)
    rows = models.feature_importance(spark, str(tmp_path), FAST_BOOSTING).collect()
    rows.sort(key=lambda row: (-row.importance, row.feature_name))

    assert [row.importance_rank for row in rows] == [1, 2, 3, 4, 5, 6]
    assert {row.train_rows for row in rows} == {len(archive["training"])}
    assert sum(row.importance for row in rows) == pytest.approx(1)
    assert index_by_keys(rows, "feature_name")["unique_products_30",].importance == 0


def test_training_accepts_single_row_and_rejects_empty_training_set(
    spark, archive, tmp_path
):
    write_table(tmp_path, "archived_features", list(archive["training"].values())[:1])
    assert (
        collect_sorted_tuples(
            models.feature_importance(spark, str(tmp_path), FAST_BOOSTING), "importance"
        )
        == [(0.0,)] * 6
    )
    curve_df = models.boosting_curve(spark, str(tmp_path), FAST_BOOSTING)
    assert set(collect_sorted_tuples(curve_df, "holdout_loss", "holdout_rows")) == {
        (None, 0)
    }

    write_table(tmp_path, "archived_features", archive["holdout"].values())
    with pytest.raises(EmptyInputError):
        models.train_classifier(spark, str(tmp_path), FAST_BOOSTING)


def test_reloaded_model_streaming_scores_and_loss_curve_match_fitted_model(
    spark, small_dir, archive
):
    scores_by_key = index_by_keys(
        models.model_roundtrip(spark, small_dir, FAST_BOOSTING).collect(),
        "customerid",
        "run_id",
    )
    for key, row in scores_by_key.items():
        assert row.probability == row.reloaded_probability
        assert (
            row.scorable
            == (key in archive["scorable"])
            == (row.probability is not None)
        )

    streaming_scores = stream_score_customers(spark, small_dir, FAST_BOOSTING).collect()
    assert sorted(row[:3] for row in streaming_scores) == sorted(
        (*key, scores_by_key[key].probability) for key in archive["scorable"]
    )
    assert_scores_consistent(streaming_scores)
    assert_auc_meets_baseline(
        streaming_scores, archive["training"], 0.03, "customerid", "run_id"
    )

    def expected_log_loss(split):
        losses = [
            -math.log(abs(1 - row["target"] - scores_by_key[key].probability))
            for key, row in archive[split].items()
        ]
        return pytest.approx(sum(losses) / len(losses))

    curve = collect_sorted_tuples(
        models.boosting_curve(spark, small_dir, FAST_BOOSTING)
    )
    splits = ("training", "holdout")
    assert curve[-1] == (
        FAST_BOOSTING.trees,
        *map(expected_log_loss, splits),
        *(len(archive[split]) for split in splits),
    )
    assert all(
        later[0] == earlier[0] + 1 and later[1] <= earlier[1]
        for earlier, later in pairwise(curve)
    )


def test_train_job_registers_next_model_based_on_holdout_auc(slow, medium_dir):
    rows = slow("train_job")
    dataset = get_reference_rows(
        features_sql.TRAINING_FEATURES, medium_dir, "customerid"
    )
    holdout_auc = round(auc(row for row in rows if row.held_out), 4)
    next_id = (
        max(run["model_id"] for run in read_table_rows(medium_dir, "training_runs")) + 1
    )

    assert sorted(row[:2] for row in rows) == sorted(
        (*key, row["target"]) for key, row in dataset.items()
    )
    assert {(row.model_id, row.roc_auc, row.is_active) for row in rows} == {
        (next_id, holdout_auc, holdout_auc >= 0.7)
    }
    for is_holdout in (False, True):
        assert_auc_meets_baseline(
            rows,
            {row[:1]: dataset[row[:1]] for row in rows if row.held_out == is_holdout},
            0.05,
            "customerid",
        )


def test_score_job_scores_current_customers_with_default_model_and_flags_drift(
    slow, medium_dir
):
    rows = slow("score_job")
    backtest = get_reference_rows(drift_sql.SHIFT_BACKTEST, medium_dir, "shift_days")[
        0,
    ]

    assert_scores_consistent(rows)
    assert_auc_meets_baseline(
        rows,
        get_reference_rows(
            features_sql.LABELLED_MODEL_INPUTS, medium_dir, "customerid"
        ),
        0.08,
        "customerid",
    )
    assert [(row.model_id, row.run_id, *row[-2:]) for row in rows] == [
        (1, 1, backtest["drift_detected_mean"], backtest["drift_detected_std"])
    ] * backtest["customers"]


def test_train_and_score_job_scores_the_stored_table(slow, small_dir):
    rows = slow("train_and_score")
    dataset = get_reference_rows(
        features_sql.LABELLED_MODEL_INPUTS, small_dir, "customerid"
    )

    assert sorted(row[:2] for row in rows) == sorted(
        (*key, row["target"]) for key, row in dataset.items()
    )
    assert_scores_consistent(rows)
    assert_auc_meets_baseline(rows, dataset, 0.05, "customerid")


def test_out_of_time_validation_uses_recency_origin_of_each_model(
    spark, slow, small_dir, reports
):
    rows = slow("out_of_time")
    reported_aucs = dict(
        collect_sorted_tuples(
            spark.read.parquet(f"{reports}/later_window_auc"), "recency_from", "auc"
        )
    )
    dataset = get_reference_rows(
        features_sql.LABELLED_MODEL_INPUTS, small_dir, "customerid"
    )

    for origin, offset in (("anchor", 30), ("cutoff", 0)):
        scores = [row for row in rows if row.recency_from == origin]
        expected = [
            (*key, row["days_since_last_order"] + offset, row["target"])
            for key, row in dataset.items()
        ]
        assert sorted(row[1:4] for row in scores) == sorted(expected)
        assert_auc_meets_baseline(scores, dataset, 0.25, "customerid")
        assert reported_aucs[origin] == pytest.approx(auc(scores))


def test_shifted_models_are_versioned_in_order_and_latest_passing_model_is_active(
    slow, medium_dir
):
    rows = sorted(slow("shifts"), key=lambda row: row.model_version)
    split_sql = f"SELECT *, {evaluation_sql.IS_HELD_OUT} AS held_out FROM ({features_sql.MODEL_INPUTS_BY_SHIFT})"
    inputs = run_sql(split_sql, medium_dir).to_pylist()

    assert [row[:2] for row in rows] == [(90, 1), (60, 2), (30, 3)]
    assert [row for row in rows if row.is_active] == [
        row for row in rows if row.roc_auc >= 0.7
    ][-1:]
    for row in rows:
        shift_inputs = [
            customer for customer in inputs if customer["shift_days"] == row.shift_days
        ]
        training, holdout = (
            [
                customer
                for customer in shift_inputs
                if customer["held_out"] == is_holdout
            ]
            for is_holdout in (0, 1)
        )
        assert row[2:5] == (
            len(training),
            len(holdout),
            pytest.approx(auc(holdout, "total_orders_count")),
        )
        assert row.roc_auc >= row.baseline_auc - 0.05


def test_shift_without_customers_is_registered_as_failed(spark, tmp_path):
    write_table(tmp_path, "orders_clean", [make_warehouse_line(1, "1", "2024-01-01")])

    assert collect_sorted_tuples(
        models.shift_model_comparison(spark, str(tmp_path), FAST_BOOSTING)
    ) == [
        (shift, version, 0, 0, None, None, False, False)
        for shift, version in ((30, 3), (60, 2), (90, 1))
    ]


def test_source_to_scores_uses_newly_loaded_warehouse(slow, small_dir, tmp_path):
    rows = slow("source_to_scores")
    write_table(
        tmp_path,
        "orders_clean",
        run_sql(staging_sql.CONFORMED_LINES, small_dir).to_pylist(),
    )
    dataset = get_reference_rows(
        features_sql.LABELLED_MODEL_INPUTS, str(tmp_path), "customerid"
    )

    expected = [
        (*key, row["total_spent_30"], row["total_orders_count"])
        for key, row in dataset.items()
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    assert_scores_consistent(rows)
    assert_auc_meets_baseline(rows, dataset, 0.25, "customerid")


def test_load_and_score_cycle_skips_batch_without_scorable_customers(spark, tmp_path):
    def make_purchases(batch_no, time, customer_count):
        return [
            make_raw_line(
                f"{time}/{customer_id}", time, customerid=customer_id, batch_no=batch_no
            )
            for customer_id in range(customer_count)
        ]

    deliveries = [
        (1, "2024-01-15", 9),
        (1, "2024-02-15", 4),
        (1, "2024-03-15", 3),
        (1, "2024-05-01", 1),
    ]
    deliveries += [(4, "2024-09-01", 5), (6, "2024-10-15", 1)]
    write_table(
        tmp_path,
        "raw_orders",
        (row for delivery in deliveries for row in make_purchases(*delivery)),
    )
    runs = collect_sorted_tuples(
        models.load_and_score_cycle(spark, str(tmp_path), FAST_BOOSTING)
    )

    assert [run[:5] for run in runs] == [(1, 1, 3, True, False), (6, 2, 5, True, True)]
    assert all(0 <= run[5] <= 1 for run in runs)


def test_model_is_replaced_only_after_drift_and_only_by_passing_model(spark, tmp_path):
    def make_run_rows(run_id, scale, is_labelled=True):
        rows = (
            dict.fromkeys(MODEL_INPUTS, scale * (1 + n % 2)) | {"customerid": n}
            for n in range(60)
        )
        return [
            row
            | {
                "run_id": run_id,
                "target": row["customerid"] % 2 if is_labelled else None,
            }
            for row in rows
        ]

    unscorable_row = {"customerid": 1, "run_id": 9}
    archived_rows = [
        *make_run_rows(1, 10),
        *make_run_rows(2, 11),
        *make_run_rows(4, 50, is_labelled=False),
        *make_run_rows(5, 50),
        *make_run_rows(7, 55),
        unscorable_row,
    ]
    write_table(tmp_path, "archived_features", archived_rows)

    assert collect_sorted_tuples(
        models.retrain_on_drift_job(spark, str(tmp_path), BoostingConfig(trees=1)).drop(
            "score_auc"
        )
    ) == [
        (1, 60, None, False, False, 1, 1.0),
        (2, 60, 1, False, False, None, None),
        (4, 60, 1, True, True, 2, None),
        (5, 60, 1, True, True, 3, 1.0),
        (7, 60, 3, False, False, None, None),
        (9, 0, 3, False, False, None, None),
    ]
