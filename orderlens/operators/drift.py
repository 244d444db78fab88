"""Feature drift detection: compare model input statistics against a model's baseline.

Drift is evaluated at two levels. A *feature* drifts if any of its five statistics changes by more than
the threshold. A *run* is flagged if the change in a mean or standard deviation exceeds the threshold
after rounding to a whole percent. A 20.4% change therefore flags the feature but not the run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    col,
    count,
    count_if,
    greatest,
    lit,
    try_divide,
)

from orderlens.functions.numbers import finite_or_null, zero_if_null
from orderlens.operators.frames import literal_column
from orderlens.operators.profile import compute_exact_profile
from orderlens.schemas import CHANGE_COLUMNS, INT, MODEL_INPUTS, STATISTICS, STRING
from orderlens.session import materialize
from orderlens.settings import DRIFT_THRESHOLD_PCT

EPSILON = 1e-9
"""Added to the denominator so that a change from a zero baseline is very large instead of undefined."""


def compare_to_baseline(
    current: DataFrame, baseline: DataFrame, on: Sequence[str] = ("feature_name",)
) -> DataFrame:
    """Join a profile to its baseline and add a ``*_diff_pct`` column for each statistic in the profile.

    The percent change is null if either value is null or the result is not finite.
    """
    renamed_baseline = baseline.withColumnsRenamed(
        {f"{name}_value": f"_base_{name}" for name in STATISTICS}
    )

    def pct_change(name: str) -> Column:
        baseline_value = col(f"_base_{name}")
        return finite_or_null(
            try_divide(col(f"{name}_value") - baseline_value, baseline_value + EPSILON)
            * 100
        )

    diff_columns = {
        f"{name}_diff_pct": pct_change(name)
        for name in STATISTICS
        if f"{name}_value" in current.columns
    }
    return (
        current.join(renamed_baseline, list(on))
        .withColumns(diff_columns)
        .drop(*(f"_base_{name}" for name in STATISTICS))
    )


def compare_runs(
    current: DataFrame, runs: DataFrame, baselines: DataFrame
) -> DataFrame:
    """Compare the profile of each ``run_id`` with the baseline of the model used by that run."""
    current_with_model = current.join(runs.select("run_id", "model_id"), "run_id")
    return compare_to_baseline(
        current_with_model, baselines, ["model_id", "feature_name"]
    )


def is_drift(threshold: float = DRIFT_THRESHOLD_PCT) -> Column:
    """Return whether any of a feature's absolute percent changes exceeds the threshold."""
    return zero_if_null(greatest(*map(F.abs, CHANGE_COLUMNS))) > threshold


def rounded_change_pct(statistic: str) -> Column:
    """Round a statistic's change to a whole percent using half-even rounding."""
    return bround(f"{statistic}_diff_pct")


def triggers_drift_flag(
    statistic: str, threshold: float = DRIFT_THRESHOLD_PCT
) -> Column:
    """Return whether a statistic's rounded change triggers the run-level drift flag."""
    return F.abs(zero_if_null(rounded_change_pct(statistic))) > threshold


def run_flags(threshold: float = DRIFT_THRESHOLD_PCT) -> list[Column]:
    """Build the ``drift_detected_mean`` and ``drift_detected_std`` aggregates over a baseline comparison."""
    return [
        (count_if(triggers_drift_flag(name, threshold)) > 0).alias(
            f"drift_detected_{name}"
        )
        for name in ("mean", "std")
    ]


def feature_report(
    comparison: DataFrame, *keys: str, threshold: float = DRIFT_THRESHOLD_PCT
) -> DataFrame:
    """Return the five rounded percent changes and the drift flag for each feature."""
    diff_columns = (
        rounded_change_pct(name).alias(f"{name}_diff_pct") for name in STATISTICS
    )
    return comparison.select(
        *keys, "feature_name", *diff_columns, is_drift(threshold).alias("is_drift")
    )


def summarize_scoring_runs(
    runs: DataFrame,
    scores: DataFrame,
    comparison: DataFrame,
    threshold: float = DRIFT_THRESHOLD_PCT,
) -> DataFrame:
    """Add the score count and both drift flags to each run. Flags are false for runs with no comparison."""
    score_counts = scores.groupBy("run_id").agg(count("*").alias("rows_count"))
    drift_flags = comparison.groupBy("run_id").agg(*run_flags(threshold))
    return (
        runs.join(score_counts, "run_id", "left")
        .join(drift_flags, "run_id", "left")
        .fillna(
            {"rows_count": 0, "drift_detected_mean": False, "drift_detected_std": False}
        )
        .withColumn("drift_threshold", lit(float(threshold)))
    )


def _compare_to_baseline_shift(
    inputs: DataFrame, baseline_shift: int, features: Sequence[str] = MODEL_INPUTS
) -> DataFrame:
    profiles = materialize(
        compute_exact_profile(inputs, ["shift_days"], features)
    ).drop("value_count")
    return compare_to_baseline(
        profiles,
        profiles.filter(col("shift_days") == baseline_shift).drop("shift_days"),
    )


def drift_between_shifts(
    inputs: DataFrame,
    features: Sequence[str],
    baseline_shift: int,
    current_shift: int,
    threshold: float = DRIFT_THRESHOLD_PCT,
) -> DataFrame:
    """Return each feature's unrounded percent changes and drift flag between two window shifts."""
    comparison = _compare_to_baseline_shift(
        materialize(inputs), baseline_shift, features
    )
    feature_names = literal_column(
        inputs.sparkSession, "feature_name", STRING, features
    )
    return feature_names.join(
        comparison.filter(col("shift_days") == current_shift), "feature_name", "left"
    ).select("feature_name", *CHANGE_COLUMNS, is_drift(threshold).alias("is_drift"))


def backtest(
    inputs: DataFrame,
    shifts: Sequence[int],
    baseline_shift: int,
    threshold: float = DRIFT_THRESHOLD_PCT,
) -> DataFrame:
    """Compute customer count, repeat purchase rate and drift per shift of labelled inputs, including empty shifts."""
    inputs = materialize(inputs)
    population = inputs.groupBy("shift_days").agg(
        count("*").alias("customers"), F.sum("target").alias("positives")
    )
    requested_shifts = literal_column(inputs.sparkSession, "shift_days", INT, shifts)
    return (
        requested_shifts.join(population, "shift_days", "left")
        .fillna(0)
        .join(_compare_to_baseline_shift(inputs, baseline_shift), "shift_days", "left")
        .groupBy("shift_days", "customers", "positives")
        .agg(
            try_divide("positives", "customers").alias("label_rate"),
            count_if(is_drift(threshold)).cast("int").alias("drifting_features"),
            *run_flags(threshold),
        )
    )
