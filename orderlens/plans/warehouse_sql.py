"""DuckDB reference queries for the warehouse plans."""

from __future__ import annotations

from orderlens.plans.staging_sql import (
    AFTER_WATERMARK,
    CONFORMED_LINES,
    conform_lines_sql,
)

_DAILY_COLUMNS = """invoicedate::DATE AS order_date, count(DISTINCT invoiceno) AS total_orders,
       sum(quantity)::BIGINT AS total_quantity, sum(revenue)::DECIMAL(24, 2) AS total_revenue"""

WAREHOUSE_DAILY_SALES = f"SELECT {_DAILY_COLUMNS} FROM orders_clean GROUP BY 1"

SOURCE_DAILY_SALES = f"SELECT {_DAILY_COLUMNS} FROM ({CONFORMED_LINES}) GROUP BY 1"

UPSERTED_DAILY_SALES = f"""
SELECT {_DAILY_COLUMNS},
       CASE WHEN bool_and(is_old) THEN 'kept' WHEN bool_or(is_old) THEN 'updated' ELSE 'inserted' END AS change_kind
FROM (SELECT *, true AS is_old FROM orders_clean
      UNION ALL
      SELECT *, false FROM ({conform_lines_sql(AFTER_WATERMARK)}) WHERE row_hash NOT IN (SELECT row_hash FROM orders_clean))
GROUP BY 1"""

APPEND_REPORT = f"""
SELECT date_trunc('month', invoicedate)::DATE AS month_start,
       count(*) FILTER (offered) AS attempted_rows,
       count(*) FILTER (offered AND kept) AS inserted_rows,
       count(*) FILTER (NOT kept) AS skipped_rows,
       count(*) FILTER (kept) AS stored_rows,
       coalesce(sum(revenue) FILTER (kept), 0)::DECIMAL(24, 2) AS stored_revenue
FROM (SELECT invoicedate, revenue, false AS offered, true AS kept FROM orders_clean
      UNION ALL
      SELECT invoicedate, revenue, true, row_hash NOT IN (SELECT row_hash FROM orders_clean) FROM ({CONFORMED_LINES}))
GROUP BY 1"""

RECONCILIATION = f"""
SELECT coalesce(w.invoicedate, s.invoicedate)::DATE AS order_date,
       count(*) FILTER (w.row_hash = s.row_hash) AS matched_rows,
       count(*) FILTER (w.row_hash IS NULL) AS source_only_rows,
       coalesce(sum(s.revenue) FILTER (w.row_hash IS NULL), 0)::DECIMAL(24, 2) AS source_only_revenue,
       count(*) FILTER (s.row_hash IS NULL) AS stored_only_rows,
       coalesce(sum(w.revenue) FILTER (s.row_hash IS NULL), 0)::DECIMAL(24, 2) AS stored_only_revenue
FROM ({CONFORMED_LINES}) s FULL JOIN orders_clean w ON s.row_hash = w.row_hash
GROUP BY 1"""

EXACT_SALES_ROLLUP = """
SELECT grain, date_trunc(grain, invoicedate)::DATE AS period_start, count(DISTINCT invoiceno) AS total_orders,
       sum(quantity)::BIGINT AS total_quantity, sum(revenue)::DECIMAL(24, 2) AS total_revenue
FROM (SELECT *, unnest(['day', 'month']) AS grain FROM orders_clean)
GROUP BY 1, 2"""

EXACT_WINDOW_POPULATION = """
WITH dates AS (SELECT invoicedate::DATE AS order_date, count(*) AS line_count FROM orders_clean GROUP BY 1)
SELECT order_date, line_count, count(DISTINCT customerid) AS customers_30,
       count(DISTINCT customerid) FILTER (invoicedate::DATE >= order_date - 6) AS customers_7
FROM dates JOIN orders_clean ON invoicedate::DATE BETWEEN order_date - 29 AND order_date
GROUP BY 1, 2"""
