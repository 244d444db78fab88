"""DuckDB SQL equivalents of the score plans."""

from __future__ import annotations

IS_VALID_PROBABILITY = "probability BETWEEN 0 AND 1"
SEGMENT = f"""CASE WHEN NOT {IS_VALID_PROBABILITY} THEN NULL
    WHEN probability >= 0.7::DOUBLE THEN 'high' WHEN probability >= 0.4::DOUBLE THEN 'medium' ELSE 'low' END"""

DECISIONS = f"""
SELECT customerid, run_id, model_id,
       CASE WHEN {IS_VALID_PROBABILITY} AND threshold BETWEEN 0 AND 1 THEN (probability >= threshold)::INT END AS prediction,
       {SEGMENT} AS segment
FROM customer_scores LEFT JOIN training_runs USING (model_id)"""

PROBABILITY_SUMMARY = f"""
SELECT run_id, count(*) FILTER ({IS_VALID_PROBABILITY}) AS valid_scores, count(*) - valid_scores AS invalid_scores,
       min(probability) FILTER ({IS_VALID_PROBABILITY}) AS min_probability, max(probability) FILTER ({IS_VALID_PROBABILITY}) AS max_probability,
       avg(probability) FILTER ({IS_VALID_PROBABILITY}) AS mean_probability
FROM customer_scores GROUP BY run_id"""

SEGMENT_DISTRIBUTION = f"""
SELECT run_id, {SEGMENT} AS segment, count(*) AS customers,
       round_even(100 * count(*) / sum(count(*)) OVER (PARTITION BY run_id), 0)::INT AS share_pct,
       round_even(round(avg(probability) * 100, 10), 0) / 100 AS mean_probability
FROM customer_scores WHERE {IS_VALID_PROBABILITY} GROUP BY 1, 2"""

PREDICTIONS_BY_SEGMENT = f"""
SELECT run_id, segment, count(*) AS customers,
       round_even(100 * sum(1 - prediction) / count(*), 0)::INT AS pred_0,
       round_even(100 * sum(prediction) / count(*), 0)::INT AS pred_1
FROM ({DECISIONS}) WHERE prediction IS NOT NULL GROUP BY 1, 2"""

SEGMENT_TRANSITIONS = f"""
WITH counted AS (SELECT run_id AS scored_in, customerid, {SEGMENT} AS segment FROM customer_scores WHERE {IS_VALID_PROBABILITY}),
pairs AS (
    SELECT scored_in AS run_id, lag(scored_in) OVER (ORDER BY scored_in) AS previous_run_id
    FROM (SELECT DISTINCT scored_in FROM counted) QUALIFY previous_run_id IS NOT NULL
)
SELECT run_id, previous_run_id, coalesce(earlier.segment, 'absent') AS from_segment,
       coalesce(later.segment, 'absent') AS to_segment, count(*) AS customers
FROM (FROM pairs JOIN counted ON scored_in = previous_run_id) earlier
FULL JOIN (FROM pairs JOIN counted ON scored_in = run_id) later USING (run_id, previous_run_id, customerid)
GROUP BY 1, 2, 3, 4"""

PURCHASES_BY_SEGMENT = f"""
WITH outcomes AS (
    SELECT run_id, {SEGMENT} AS segment, probability,
           (SELECT sum(revenue) FROM orders_clean o
            WHERE o.customerid = s.customerid
              AND invoicedate >= scored_at AND invoicedate < scored_at + INTERVAL 30 DAY) AS revenue
    FROM customer_scores s
    WHERE {IS_VALID_PROBABILITY} AND scored_at >= (SELECT min(invoicedate) FROM orders_clean)
      AND scored_at + INTERVAL 30 DAY <= (SELECT max(invoicedate) FROM orders_clean)
)
SELECT run_id, segment, count(*) AS customers, count(revenue) AS buyers, buyers / customers AS repurchase_rate,
       avg(probability) AS mean_probability, coalesce(sum(revenue), 0)::DECIMAL(24, 2) AS total_revenue
FROM outcomes GROUP BY 1, 2"""

APPENDED_SCORE_HISTORY = f"""
WITH earlier AS (FROM customer_scores WHERE run_id < (SELECT max(run_id) FROM customer_scores)),
appended AS (
    SELECT * REPLACE ((SELECT coalesce(max(run_id), 0) + 1 FROM earlier) AS run_id)
    FROM customer_scores s WHERE s.run_id = (SELECT max(run_id) FROM customer_scores)
)
SELECT run_id, model_id, count(*) AS row_count, count(DISTINCT customerid) AS customers,
       avg(probability) FILTER ({IS_VALID_PROBABILITY}) AS mean_probability
FROM (FROM earlier UNION ALL FROM appended) GROUP BY 1, 2"""
