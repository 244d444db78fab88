"""DuckDB reference queries for the final results of the streaming plans."""

from __future__ import annotations

from orderlens.plans.drift_sql import RUNS_WITH_BASELINES, drift_flag_sql
from orderlens.plans.history_sql import LAST_EVENTS
from orderlens.plans.scores_sql import SEGMENT, IS_VALID_PROBABILITY
from orderlens.plans.staging_sql import IS_SALE, conform_lines_sql

STREAMED_WAREHOUSE = f"""
{conform_lines_sql("FROM raw_orders", "row_hash, batch_no")}
QUALIFY row_number() OVER (PARTITION BY row_hash ORDER BY batch_no) = 1"""

DELIVERY_VIOLATIONS = f"""
SELECT batch_no, count(*) AS line_count, count(*) - count(invoiceno) AS no_invoice,
       count(*) - count(invoicedate) AS no_date, count(*) - count(customerid) AS no_customer,
       count(*) FILTER (starts_with(invoiceno, 'C')) AS cancelled,
       count(*) FILTER (coalesce(quantity, 0) <= 0) AS bad_quantity,
       count(*) FILTER (coalesce(unitprice, 0) <= 0) AS bad_price,
       count(invoicedate) FILTER ({IS_SALE}) AS sound_lines
FROM raw_orders GROUP BY batch_no"""

CUSTOMER_LIFETIME = """
SELECT customerid, min(invoicedate) AS first_time, max(invoicedate) AS last_time,
       count(DISTINCT invoiceno) AS total_orders_count, sum(revenue)::DECIMAL(24, 2) AS total_spent_lifetime,
       total_spent_lifetime::DOUBLE / total_orders_count AS avg_order_lifetime
FROM orders_clean GROUP BY customerid"""

FEED_STATUS = f"""
SELECT feed_name, count(*) AS run_count, count(*) FILTER (status = 'running') AS running_runs,
       count(*) FILTER (status = 'success') AS success_runs, count(*) FILTER (status = 'failed') AS failed_runs,
       coalesce(sum(rows_loaded_to_dwh) FILTER (status = 'success'), 0)::BIGINT AS rows_loaded,
       max(watermark_value) FILTER (status = 'success') AS highest_watermark
FROM ({LAST_EVENTS}) GROUP BY feed_name"""

LATEST_SCORES = f"""
SELECT customerid, run_id, model_id, probability, {SEGMENT} AS segment,
       count(*) OVER (PARTITION BY customerid) AS times_scored
FROM customer_scores WHERE {IS_VALID_PROBABILITY}
QUALIFY row_number() OVER (PARTITION BY customerid ORDER BY run_id DESC) = 1"""

MONITORED_DRIFT = f"""
SELECT run_id, baseline_id, feature_name, value_count, now.mean_value, now.std_value,
       {drift_flag_sql("mean")} AS mean_drift, {drift_flag_sql("std")} AS std_drift
FROM {RUNS_WITH_BASELINES}"""
