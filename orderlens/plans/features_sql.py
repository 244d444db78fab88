"""DuckDB reference queries for the feature plans."""

from __future__ import annotations


def _windowed_lines_cte(*shifts: int) -> str:
    """Build the ``placed`` CTE: one row per warehouse line and shift, with a membership flag for each period."""
    return f"""placed AS (
    SELECT *, anchor - to_days(30 + shift_days) AS cutoff,
           invoicedate < cutoff AS in_life,
           in_life AND invoicedate >= cutoff - INTERVAL 30 DAY AS in_window,
           in_life AND invoicedate >= cutoff - INTERVAL 7 DAY AS in_week,
           NOT in_life AND invoicedate < cutoff + INTERVAL 30 DAY AS in_label
    FROM (SELECT *, (SELECT max(invoicedate) FROM orders_clean) AS anchor, unnest({list(shifts)}) AS shift_days
          FROM orders_clean)
)"""


def _round_half_up_sql(
    numerator: str, denominator: str, precision: int, scale: int
) -> str:
    unscaled_value = f"sign({numerator}) * ((2 * abs({numerator} * {10**scale})::HUGEINT + {denominator}) // (2 * {denominator}))"
    return f"(({unscaled_value})::DECIMAL(30, 0) * {10**-scale:.{scale}f})::DECIMAL({precision}, {scale})"


def _features_sql(shift_days: int, recency_reference: str, rounded: bool) -> str:
    def divide_sql(numerator: str, denominator: str, precision: int, scale: int) -> str:
        return (
            _round_half_up_sql(numerator, denominator, precision, scale)
            if rounded
            else f"{numerator}::DOUBLE / {denominator}"
        )

    return f"""
WITH {_windowed_lines_cte(shift_days)},
orders AS (
    SELECT customerid, (sum(revenue) * 100)::HUGEINT AS cents,
           date_part('day', min(invoicedate)
                            - lag(min(invoicedate)) OVER (PARTITION BY customerid ORDER BY min(invoicedate))) AS gap
    FROM placed WHERE in_window GROUP BY customerid, invoiceno
), spread AS (
    SELECT customerid, coalesce(sum(gap), 0) AS gap_days, greatest(count(gap), 1) AS gaps,
           floor(sqrt((count(*) * sum(cents * cents) - sum(cents) * sum(cents)) / (count(*) * gaps)) + 0.5) AS std_cents
    FROM orders GROUP BY customerid
)
SELECT customerid,
       count(DISTINCT invoiceno) FILTER (in_window) AS orders_count_30,
       count(DISTINCT invoiceno) FILTER (in_week) AS orders_count_7,
       (sum(revenue) FILTER (in_window))::DECIMAL(24, 2) AS total_spent_30,
       {divide_sql("total_spent_30", "orders_count_30", 24, 2)} AS avg_order_30,
       count(DISTINCT stockcode) FILTER (in_window) AS unique_products_30,
       count(DISTINCT invoicedate::DATE) FILTER (in_window) AS active_days_30,
       count(DISTINCT invoicedate::DATE) FILTER (in_week) AS active_days_7,
       (min(date_part('day', {recency_reference} - invoicedate)) FILTER (in_window))::INT AS days_since_last_order,
       (std_cents::DECIMAL(24, 0) * 0.01)::DECIMAL(24, 2) AS std_order_value,
       {divide_sql("gap_days", "gaps", 10, 2)} AS avg_days_between_orders,
       max(date_part('day', cutoff - invoicedate))::INT AS customer_lifetime_days,
       count(DISTINCT invoiceno) FILTER (in_life) AS total_orders_count,
       (sum(revenue) FILTER (in_life))::DECIMAL(24, 2) AS total_spent_lifetime,
       {divide_sql("total_spent_lifetime", "total_orders_count", 24, 2)} AS avg_order_lifetime,
       {divide_sql("orders_count_7", "orders_count_30", 10, 4)} AS order_frequency_ratio,
       bool_or(in_label)::INT AS target
FROM placed JOIN spread USING (customerid)
GROUP BY customerid, gap_days, gaps, std_cents"""


MODEL_INPUTS = (
    "total_spent_30, avg_order_30, unique_products_30, "
    "days_since_last_order, customer_lifetime_days, total_orders_count"
)

TRAINING_FEATURES = _features_sql(60, "anchor", rounded=False)

SCORING_FEATURES = (
    f"SELECT * EXCLUDE (target) FROM ({_features_sql(0, 'anchor', rounded=False)})"
)

STORED_FEATURES = (
    f"SELECT * EXCLUDE (target) FROM ({_features_sql(0, 'cutoff', rounded=True)})"
)

LABELLED_MODEL_INPUTS = f"SELECT customerid, {MODEL_INPUTS}, target FROM ({_features_sql(0, 'cutoff', rounded=True)})"

MODEL_INPUTS_BY_SHIFT = f"""
WITH {_windowed_lines_cte(0, 30, 60, 90, 120)}
SELECT shift_days, customerid,
       (sum(revenue) FILTER (in_window))::DECIMAL(24, 2) AS total_spent_30,
       total_spent_30::DOUBLE / count(DISTINCT invoiceno) FILTER (in_window) AS avg_order_30,
       count(DISTINCT stockcode) FILTER (in_window) AS unique_products_30,
       (min(date_part('day', anchor - invoicedate)) FILTER (in_window))::INT AS days_since_last_order,
       max(date_part('day', cutoff - invoicedate))::INT AS customer_lifetime_days,
       count(DISTINCT invoiceno) FILTER (in_life) AS total_orders_count,
       bool_or(in_label)::INT AS target
FROM placed GROUP BY shift_days, customerid HAVING bool_or(in_window)"""

WINDOW_COVERAGE = """
WITH windows AS (
    SELECT window_name, (SELECT max(invoicedate) FROM orders_clean) - to_days(back) AS window_start
    FROM (VALUES ('train_features', 120), ('train_label', 90), ('score_features', 60), ('score_label', 30))
         AS named(window_name, back)
)
SELECT window_name, window_start, window_start + INTERVAL 30 DAY AS window_end,
       count(row_hash) AS line_count, count(DISTINCT customerid) AS customers,
       count(DISTINCT (customerid, invoiceno)) FILTER (row_hash IS NOT NULL) AS order_count,
       coalesce(sum(revenue), 0)::DECIMAL(24, 2) AS total_revenue
FROM windows LEFT JOIN orders_clean ON invoicedate >= window_start AND invoicedate < window_start + INTERVAL 30 DAY
GROUP BY 1, 2"""

ORDER_TOTALS = f"""
WITH {_windowed_lines_cte(0)}
SELECT customerid, invoiceno, sum(revenue)::DECIMAL(24, 2) AS lifetime_value, min(invoicedate) AS first_time,
       (sum(revenue) FILTER (in_window))::DECIMAL(24, 2) AS window_value,
       min(invoicedate) FILTER (in_window) AS window_time
FROM placed WHERE in_life GROUP BY 1, 2"""

ORDER_GAPS = f"""
WITH {_windowed_lines_cte(0)},
orders AS (SELECT customerid, invoiceno, min(invoicedate) AS order_time FROM placed WHERE in_window GROUP BY 1, 2)
SELECT *, lag(invoiceno) OVER earlier AS previous_invoiceno, lag(order_time) OVER earlier AS previous_time,
       date_part('day', order_time - lag(order_time) OVER earlier)::INT AS gap_days
FROM orders WINDOW earlier AS (PARTITION BY customerid ORDER BY order_time, invoiceno)"""

LIFETIME_TOTALS = f"""
WITH {_windowed_lines_cte(0)}
SELECT customerid, max(date_part('day', cutoff - invoicedate))::INT AS customer_lifetime_days,
       count(DISTINCT invoiceno) AS total_orders_count, sum(revenue)::DECIMAL(24, 2) AS total_spent_lifetime,
       total_spent_lifetime::DOUBLE / total_orders_count AS avg_order_lifetime
FROM placed WHERE in_life GROUP BY customerid"""
