"""DuckDB reference queries for the evaluation and registry plans."""

from __future__ import annotations

from orderlens.plans.scores_sql import IS_VALID_PROBABILITY

_LABELLED_SCORES_CTE = f"""pairs AS (
    SELECT run_id, model_id, target, probability, (probability >= 0.5)::INT AS predicted
    FROM customer_scores JOIN archived_features USING (customerid, run_id)
    WHERE target IN (0, 1) AND {IS_VALID_PROBABILITY}
)"""


def _concordant_pairs_sql(group_key: str) -> str:
    """Build SQL that counts concordant positive-negative pairs per ``group_key`` from the positives' mid-ranks."""
    return f"""
    WITH {_LABELLED_SCORES_CTE}, ranked AS (
        SELECT *, rank() OVER (PARTITION BY {group_key} ORDER BY probability)
                  + (count(*) OVER (PARTITION BY {group_key}, probability) - 1) / 2 AS mid_rank
        FROM pairs
    )
    SELECT {group_key}, count(*) FILTER (target = 1) AS positives, count(*) FILTER (target = 0) AS negatives,
           sum(mid_rank * target) - positives * (positives + 1) / 2 AS wins, nullif(positives * negatives, 0) AS duels
    FROM ranked GROUP BY {group_key}"""


IS_HELD_OUT = "('0x' || md5('42:' || customerid)[:8])::BIGINT % 100 < 20"

HOLDOUT_SPLIT = (
    f"SELECT customerid, run_id, {IS_HELD_OUT} AS held_out FROM archived_features"
)

CLASS_BALANCE = f"""
SELECT kind, run_id, coalesce(class::VARCHAR, 'null') AS class_value, count(*) AS row_count
FROM (SELECT 'target' AS kind, run_id, target AS class FROM archived_features
      UNION ALL
      SELECT 'prediction', run_id, CASE WHEN {IS_VALID_PROBABILITY} THEN (probability >= 0.5)::INT END FROM customer_scores)
GROUP BY 1, 2, 3"""

AUC_BY_RUN = f"""
SELECT run_id, positives, negatives, round_even(wins * 10000 / duels, 0) / 10000 AS roc_auc,
       coalesce(roc_auc >= 0.7::DOUBLE, false) AS passed
FROM ({_concordant_pairs_sql("run_id")})"""

EXACT_AUC_BY_MODEL = f"SELECT model_id, positives, negatives, wins / duels AS roc_auc FROM ({_concordant_pairs_sql('model_id')})"

CLASSIFICATION_REPORT = f"""
WITH {_LABELLED_SCORES_CTE}, classes AS (
    SELECT run_id, class::VARCHAR AS report_row,
           coalesce(avg((target = class)::INT) FILTER (predicted = class), 0) AS precision_score,
           coalesce(avg((predicted = class)::INT) FILTER (target = class), 0) AS recall_score,
           coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1_score,
           count(*) FILTER (target = class) AS support, avg((target = predicted)::INT) AS accuracy
    FROM (SELECT *, unnest([0, 1]) AS class FROM pairs)
    GROUP BY run_id, class HAVING bool_or(class IN (target, predicted))
)
FROM classes
UNION ALL
SELECT run_id, 'macro', avg(precision_score), avg(recall_score), avg(f1_score), sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY run_id
UNION ALL
SELECT run_id, 'weighted', weighted_avg(precision_score, support), weighted_avg(recall_score, support),
       weighted_avg(f1_score, support), sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY run_id"""

THRESHOLD_SWEEP = f"""
WITH {_LABELLED_SCORES_CTE}, calls AS (
    SELECT *, probability >= threshold_pct / 100 AS called
    FROM (SELECT *, unnest(range(0, 101, 5))::INT AS threshold_pct FROM pairs)
)
SELECT model_id, threshold_pct,
       count(*) FILTER (called AND target = 1) AS true_positives,
       count(*) FILTER (called AND target = 0) AS false_positives,
       count(*) FILTER (NOT called AND target = 1) AS false_negatives,
       count(*) FILTER (NOT called AND target = 0) AS true_negatives,
       coalesce(avg(target) FILTER (called), 0) AS precision_score,
       coalesce(avg(called::INT) FILTER (target = 1), 0) AS recall_score
FROM calls GROUP BY 1, 2"""

REGISTRY = """
WITH gated AS (SELECT *, coalesce(roc_auc >= 0.7::DOUBLE AND NOT isnan(roc_auc), false) AS passed FROM training_runs)
SELECT model_id, row_number() OVER (ORDER BY model_id) AS model_version, model_name,
       CASE WHEN passed THEN model_path END AS model_path, threshold, f_start, f_end, t_start, t_end, passed,
       model_id IS NOT DISTINCT FROM (SELECT max(model_id) FROM gated WHERE passed) AS is_active
FROM gated"""

NEXT_RUN_METADATA = f"""
SELECT max(model_id) FILTER (is_active) AS model_id, max(model_version) FILTER (is_active) AS model_version,
       max(model_path) FILTER (is_active) AS model_path, max(threshold) FILTER (is_active) AS threshold,
       count(*) + 1 AS next_model_version, (SELECT coalesce(max(run_id), 0) + 1 FROM customer_scores) AS next_run_id
FROM ({REGISTRY})"""
