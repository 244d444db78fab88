"""Tests for AUC, feature profiles and drift on worked examples, and for the error bounds of approximate plans."""

import random
from bisect import bisect_left, bisect_right
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col

from orderlens.functions.numbers import divide_half_even
from orderlens.operators import drift, evaluation, profile
from orderlens.plans import drift_sql, evaluation_sql, warehouse_sql
from orderlens.plans.drift import feature_profile_approx
from orderlens.plans.evaluation import roc_auc_approx
from orderlens.plans.warehouse import sales_rollup_approx, window_population_approx
from orderlens.schemas import BASELINE_SCHEMA, DOUBLE, INT, LONG, record
from tests.support.builders import make_df, read_table_rows, collect_sorted_tuples
from tests.support.compare import run_sql

SCORED_SCHEMA = record(group=INT, target=INT, probability=DOUBLE)


def scored(spark, rows):
    return make_df(
        spark, SCORED_SCHEMA, (dict(zip(SCORED_SCHEMA.names, row)) for row in rows)
    )


def pair_with_reference_rows(result_df, reference_sql, data_dir, *key_columns):
    """Pair result rows with exact reference rows by sorting both on the key columns."""
    tables = (result_df.toArrow(), run_sql(reference_sql, data_dir))
    return zip(
        *(
            sorted(
                table.to_pylist(),
                key=lambda row: [row[column] for column in key_columns],
            )
            for table in tables
        ),
        strict=True,
    )


def test_quotients_are_rounded_half_to_even(spark):
    cases = [
        (numerator, denominator)
        for numerator in range(40)
        for denominator in range(1, 9)
    ]
    df = make_df(
        spark,
        record(top=LONG, bottom=LONG),
        ({"top": numerator, "bottom": denominator} for numerator, denominator in cases),
    )

    assert collect_sorted_tuples(
        df.withColumn("rounded", divide_half_even(col("top"), col("bottom")))
    ) == [(*case, round(Fraction(*case))) for case in cases]


def test_auc_counts_ties_as_half_and_requires_both_classes(spark):
    scored_df = scored(
        spark, [(1, 0, 0.1), (1, 0, 0.4), (1, 1, 0.4), (1, 1, 0.8), (2, 1, 0.9)]
    )

    assert collect_sorted_tuples(
        evaluation.exact_auc(scored_df, ["group"]), "group", "roc_auc"
    ) == [(1, 0.875), (2, None)]
    assert collect_sorted_tuples(
        evaluation.approximate_auc(scored_df, ["group"]), "group", "roc_auc"
    ) == [(1, 0.875), (2, None)]
    assert collect_sorted_tuples(evaluation.exact_auc(scored_df.limit(0))) == [
        (0, 0, None, None)
    ]


def test_approximate_auc_is_within_tolerance_for_low_variance_scores(spark):
    rng = random.Random(5)
    scored_df = scored(
        spark, ((1, n % 2, 0.5 + rng.gauss(n % 2, 1) * 1e-9) for n in range(60_000))
    ).repartition(7)

    exact_auc = evaluation.exact_auc(scored_df).first().auc
    assert evaluation.approximate_auc(
        scored_df, ["group"]
    ).first().roc_auc == pytest.approx(exact_auc, abs=0.004)


def test_profiles_interpolate_and_skip_nulls(spark):
    df = make_df(
        spark,
        record(x=DOUBLE, y=DOUBLE),
        ({"x": x} for x in (1.0, 2.0, None, float("nan"), 3.0, 10.0)),
    )

    assert collect_sorted_tuples(
        profile.compute_exact_profile(df, features=["x", "y"])
    ) == [
        ("x", 4, 4.0, pytest.approx(4.082483), 2.5, 1.75, 4.75),
        ("y", 0, *[None] * 5),
    ]


def test_exact_quantiles_across_partitions_match_numpy(spark, like_a_cluster):
    rng = random.Random(2)
    values = [
        rng.choice([7.0, rng.uniform(-5, 5), rng.expovariate(0.01)]) for _ in range(999)
    ]
    probabilities = [n / 50 for n in range(51)]
    df = make_df(spark, record(x=DOUBLE), ({"x": value} for value in values))

    actual = collect_sorted_tuples(
        profile.compute_exact_quantiles(df, probabilities, features=["x"]),
        "share",
        "quantile",
    )
    assert dict(actual) == pytest.approx(
        dict(zip(probabilities, np.quantile(values, probabilities)))
    )


def test_feature_drift_triggers_at_smaller_change_than_run_flag(spark):
    means = {
        "a": (100.0, 120.0),
        "b": (100.0, 120.4),
        "c": (100.0, 120.6),
        "d": (0.0, 1.0),
        "e": (float("nan"), 1.0),
    }
    baseline_df, current_df = (
        make_df(
            spark,
            BASELINE_SCHEMA,
            (
                {"feature_name": name, "mean_value": pair[i]}
                for name, pair in means.items()
            ),
        )
        for i in (0, 1)
    )
    drift_columns = (
        drift.rounded_change_pct("mean"),
        drift.is_drift(),
        drift.triggers_drift_flag("mean"),
    )
    drift_df = drift.compare_to_baseline(current_df, baseline_df).select(
        "feature_name", *drift_columns
    )

    assert collect_sorted_tuples(drift_df) == [
        ("a", 20, False, False),
        ("b", 20, True, False),
        ("c", 21, True, True),
        ("d", 100_000_000_000, True, True),
        ("e", None, False, False),
    ]


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_approximate_sales_rollup(spark, data_dir):
    approx_df = sales_rollup_approx(spark, data_dir)
    for actual, expected in pair_with_reference_rows(
        approx_df, warehouse_sql.EXACT_SALES_ROLLUP, data_dir, "grain", "period_start"
    ):
        assert (
            actual
            == expected | {"total_orders": approx_count(expected["total_orders"])}
            and actual["total_orders"] >= 1
        )


def test_approximate_window_population(spark, data_dir):
    approx_df = window_population_approx(spark, data_dir)
    for actual, expected in pair_with_reference_rows(
        approx_df, warehouse_sql.EXACT_WINDOW_POPULATION, data_dir, "order_date"
    ):
        assert actual == expected | {
            name: approx_count(expected[name])
            for name in ("customers_30", "customers_7")
        }


def test_approximate_auc_by_model(spark, data_dir):
    for actual, expected in pair_with_reference_rows(
        roc_auc_approx(spark, data_dir),
        evaluation_sql.EXACT_AUC_BY_MODEL,
        data_dir,
        "model_id",
    ):
        assert actual == pytest.approx(expected, abs=0.004)


def test_approximate_quartiles_are_within_rank_error_bound(spark, data_dir):
    archived_rows = read_table_rows(data_dir, "archived_features")
    approx_df = feature_profile_approx(spark, data_dir)
    for actual, expected in pair_with_reference_rows(
        approx_df, drift_sql.PROFILE_BY_RUN, data_dir, "run_id", "feature_name"
    ):
        feature_name = actual["feature_name"]
        run_values = (
            row[feature_name]
            for row in archived_rows
            if row["run_id"] == actual["run_id"]
        )
        values = sorted(float(value) for value in run_values if value is not None)
        for quartile, probability in profile.QUARTILES.items() if values else ():
            assert (
                bisect_left(values, actual[quartile])
                <= (probability + 0.001) * len(values) + 1
            )
            assert (
                bisect_right(values, actual[quartile])
                >= (probability - 0.001) * len(values) - 1
            )
            expected[quartile] = actual[quartile]
        assert actual == pytest.approx(expected)
