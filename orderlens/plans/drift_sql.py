"""DuckDB reference queries for the profile and drift plans."""

from __future__ import annotations

from orderlens.plans.features_sql import MODEL_INPUTS, MODEL_INPUTS_BY_SHIFT

_STATISTICS = ("mean", "std", "median", "q25", "q75")


def _profile_sql(
    source_query: str, group_key: str, features: str = MODEL_INPUTS
) -> str:
    feature_names = features.split(", ")
    return f"""
    SELECT {group_key}, feature_name, count(x) AS value_count, avg(x) AS mean_value, stddev_samp(x) AS std_value,
           quantile_cont(x, 0.5) AS median_value,
           quantile_cont(x, 0.25) AS q25_value, quantile_cont(x, 0.75) AS q75_value
    FROM (SELECT {group_key}, unnest({feature_names}) AS feature_name, unnest([{", ".join(f"{name}::DOUBLE" for name in feature_names)}]) AS x
          FROM ({source_query}))
    GROUP BY 1, 2"""


def _pct_change_sql(statistic: str) -> str:
    """Build SQL for a statistic's percent change from the row aliased ``base`` to the one aliased ``now``."""
    pct_change = f"(now.{statistic}_value - base.{statistic}_value) / (base.{statistic}_value + 1e-9) * 100"
    return f"CASE WHEN isfinite({pct_change}) THEN {pct_change} END"


def drift_flag_sql(statistic: str) -> str:
    """Build SQL that checks whether the absolute change from ``base`` to ``now``, rounded to a whole percent, exceeds 20."""
    return f"coalesce(abs(round_even({_pct_change_sql(statistic)}, 0)) > 20, false)"


_IS_DRIFT = f"coalesce({' OR '.join(f'abs({_pct_change_sql(name)}) > 20' for name in _STATISTICS)}, false)"
_RUN_FLAGS = f"""coalesce(bool_or({drift_flag_sql("mean")}), false) AS drift_detected_mean,
       coalesce(bool_or({drift_flag_sql("std")}), false) AS drift_detected_std"""

PROFILE_BY_RUN = _profile_sql("FROM archived_features", "run_id")

RUNS_WITH_BASELINES = f"""({PROFILE_BY_RUN}) now
JOIN scoring_runs USING (run_id) JOIN model_baselines base USING (model_id, feature_name)"""

NEW_BASELINE = f"""
SELECT (SELECT coalesce(max(model_id), 0) + 1
        FROM (SELECT model_id FROM training_runs UNION ALL SELECT model_id FROM model_baselines)) AS model_id,
       * EXCLUDE (shift_days, value_count)
FROM ({_profile_sql(MODEL_INPUTS_BY_SHIFT, "shift_days")}) WHERE shift_days = 60"""

DRIFT_BY_RUN = f"""
SELECT run_id, baseline_id, feature_name,
       {", ".join(f"round_even({_pct_change_sql(name)}, 0) AS {name}_diff_pct" for name in _STATISTICS)},
       {_IS_DRIFT} AS is_drift
FROM {RUNS_WITH_BASELINES}"""

RUN_SUMMARIES = f"""
SELECT run.run_id, run.model_id, (SELECT count(*) FROM customer_scores s WHERE s.run_id = run.run_id) AS rows_count,
       f_start, f_end, {_RUN_FLAGS}, 20::DOUBLE AS drift_threshold
FROM scoring_runs run
LEFT JOIN ({PROFILE_BY_RUN}) now ON now.run_id = run.run_id
LEFT JOIN model_baselines base ON base.model_id = run.model_id AND base.feature_name = now.feature_name
GROUP BY run.run_id, run.model_id, f_start, f_end"""

_INPUTS_WITH_CUTOFF_RECENCY = f"{MODEL_INPUTS}, recency_to_cutoff"

DRIFT_BETWEEN_WINDOWS = f"""
WITH inputs AS (SELECT *, days_since_last_order - 30 - shift_days AS recency_to_cutoff FROM ({MODEL_INPUTS_BY_SHIFT})),
profiles AS ({_profile_sql("FROM inputs", "shift_days", _INPUTS_WITH_CUTOFF_RECENCY)})
SELECT feature_name, {", ".join(f"{_pct_change_sql(name)} AS {name}_diff_pct" for name in _STATISTICS)}, {_IS_DRIFT} AS is_drift
FROM (SELECT unnest({_INPUTS_WITH_CUTOFF_RECENCY.split(", ")}) AS feature_name)
LEFT JOIN (FROM profiles WHERE shift_days = 0) now USING (feature_name)
LEFT JOIN (FROM profiles WHERE shift_days = 60) base USING (feature_name)"""

SHIFT_BACKTEST = f"""
WITH inputs AS ({MODEL_INPUTS_BY_SHIFT}),
profiles AS ({_profile_sql("FROM inputs", "shift_days")}),
population AS (
    SELECT shift_days, count(customerid) AS customers, count(*) FILTER (target = 1) AS positives,
           avg(target) AS label_rate
    FROM (SELECT unnest([0, 30, 60, 90, 120]) AS shift_days) LEFT JOIN inputs USING (shift_days) GROUP BY 1
)
SELECT population.*, (count(*) FILTER ({_IS_DRIFT}))::INT AS drifting_features, {_RUN_FLAGS}
FROM population
LEFT JOIN profiles now ON now.shift_days = population.shift_days
LEFT JOIN profiles base ON base.shift_days = 60 AND base.feature_name = now.feature_name
GROUP BY ALL"""
