"""DuckDB SQL equivalents of the staging plans."""

from __future__ import annotations

SOURCE_COLUMNS = "invoiceno, stockcode, description, quantity, invoicedate, unitprice, customerid, country"
IS_SALE = """coalesce(
    NOT starts_with(invoiceno, 'C') AND quantity > 0 AND unitprice > 0 AND customerid IS NOT NULL, false)"""

# DuckDB's case mapping is one-to-one, so letters with a multi-character uppercase form are replaced first.
_UPPERCASE_EXPANSIONS = [
    [letter, letter.upper()]
    for letter in map(chr, range(0x10000))
    if len(letter.upper()) > 1
]


def _normalize_text_sql(column: str) -> str:
    return f"""(
        SELECT upper(CASE WHEN regexp_matches(tidy, '[{"".join(letter for letter, _ in _UPPERCASE_EXPANSIONS)}]')
            THEN list_reduce(list_prepend([tidy], {_UPPERCASE_EXPANSIONS}),
                             lambda text, pair: [replace(text[1], pair[1], pair[2])])[1]
            ELSE tidy END)
        FROM (SELECT trim(regexp_replace(coalesce({column}, ''), '[\\t-\\r ]+', ' ', 'g'), ' ') AS tidy)
    ) AS {column}"""


def normalize_and_hash_sql(query: str) -> str:
    """Build SQL that normalizes the rows of ``query`` and adds ``row_hash`` and ``revenue``."""
    normalized_columns = ", ".join(
        map(_normalize_text_sql, ("invoiceno", "stockcode", "description", "country"))
    )
    return f"""
    SELECT md5(concat(invoiceno, stockcode, description, quantity, strftime(invoicedate, '%Y-%m-%d %H:%M'),
                      unitprice, customerid, country)) AS row_hash,
           *, (quantity * unitprice::DECIMAL(28, 6))::DECIMAL(29, 6) AS revenue
    FROM (SELECT * REPLACE ({normalized_columns}) FROM ({query}))"""


def staged(query: str, per: str = "row_hash") -> str:
    """Build SQL that selects the valid sales from ``query``, deduplicated on the ``per`` columns."""
    return f"""
    SELECT * FROM ({normalize_and_hash_sql(f"SELECT * FROM ({query}) WHERE {IS_SALE}")})
    QUALIFY row_number() OVER (PARTITION BY {per} ORDER BY invoicedate NULLS LAST, {SOURCE_COLUMNS}) = 1"""


def conform_lines_sql(query: str, per: str = "row_hash") -> str:
    """Build SQL that stages ``query`` and casts it to the warehouse schema, dropping nonconforming rows."""
    return f"""
    SELECT row_hash, invoiceno, stockcode, description, quantity, invoicedate,
           try_cast(round(s.unitprice, 4) AS DECIMAL(12, 4)) AS unitprice, customerid, country,
           try_cast(round(s.revenue, 2) AS DECIMAL(14, 2)) AS revenue
    FROM ({staged(query, per)}) s
    WHERE invoicedate IS NOT NULL AND round(s.unitprice, 4) < 100000000 AND round(s.revenue, 2) < 1000000000000"""


AFTER_WATERMARK = """
SELECT * FROM raw_orders
WHERE NOT EXISTS (FROM orders_clean) OR invoicedate >= (SELECT max(invoicedate) FROM orders_clean)"""

STAGED_LINES = (
    f"SELECT row_hash, {SOURCE_COLUMNS}, revenue FROM ({staged('FROM raw_orders')})"
)

CONFORMED_LINES = conform_lines_sql("FROM raw_orders")

QUARANTINED_LINES = f"""
SELECT *, CASE WHEN invoicedate IS NULL THEN 'undated' ELSE 'oversized' END AS reason
FROM ({STAGED_LINES}) ANTI JOIN ({CONFORMED_LINES}) USING (row_hash)"""

REJECTED_LINES = f"""
SELECT *, CASE WHEN invoiceno IS NULL THEN 'no_invoice'
               WHEN starts_with(invoiceno, 'C') THEN 'cancelled'
               WHEN coalesce(quantity, 0) <= 0 THEN 'bad_quantity'
               WHEN customerid IS NULL THEN 'no_customer'
               ELSE 'bad_price' END AS reason
FROM raw_orders WHERE NOT {IS_SALE}"""

DUPLICATE_GROUPS = f"""
SELECT row_hash, count(*) AS copies, count(DISTINCT batch_no) AS batches,
       min(invoicedate) AS first_time, max(invoicedate) AS last_time,
       count(DISTINCT (invoiceno, stockcode, description, quantity, date_trunc('minute', invoicedate),
                       unitprice, customerid, country)) AS variants
FROM ({normalize_and_hash_sql(f"FROM raw_orders WHERE {IS_SALE}")})
GROUP BY row_hash HAVING count(*) > 1"""

STAGING_FUNNEL = f"""
WITH delivered AS (SELECT batch_no, count(*) AS raw_rows FROM raw_orders GROUP BY batch_no),
recent AS (
    SELECT batch_no, count(*) AS lines, count(*) FILTER ({IS_SALE}) AS sales FROM ({AFTER_WATERMARK}) GROUP BY batch_no
), kept AS (
    SELECT batch_no, count(*) AS kept_rows FROM ({staged(AFTER_WATERMARK, "row_hash, batch_no")}) GROUP BY batch_no
)
SELECT batch_no, raw_rows, coalesce(lines, 0) AS after_watermark, raw_rows - after_watermark AS cut_rows,
       after_watermark - coalesce(kept_rows, 0) AS rejected_rows,
       coalesce(sales, 0) - coalesce(kept_rows, 0) AS duplicate_rows, coalesce(kept_rows, 0) AS staged_rows
FROM delivered LEFT JOIN recent USING (batch_no) LEFT JOIN kept USING (batch_no)"""

QUALITY_REPORT = f"""
WITH hashes AS (SELECT row_hash, count(*) AS lines FROM ({normalize_and_hash_sql("FROM raw_orders")}) GROUP BY row_hash),
counts AS (
    SELECT count(*) - count(invoiceno) AS null_invoiceno,
           count(*) - count(stockcode) AS null_stockcode,
           count(*) - count(quantity) AS null_quantity,
           count(*) - count(invoicedate) AS null_invoicedate,
           count(*) - count(unitprice) AS null_unitprice,
           count(*) - count(customerid) AS null_customerid,
           count(*) - count(country) AS null_country,
           count(*) FILTER (quantity IS NULL OR unitprice IS NULL) AS null_revenue,
           (SELECT count(*) FROM hashes WHERE row_hash IS NULL) AS null_row_hash,
           (SELECT count(*) FROM hashes WHERE lines > 1) AS duplicate_row_hash,
           count(*) FILTER (quantity <= 0) AS quantity_not_positive,
           count(*) FILTER (sign(quantity) * sign(unitprice) <= 0) AS revenue_not_positive,
           count(*) FILTER (unitprice < 0) AS unitprice_negative
    FROM raw_orders
)
SELECT check_name, violations, violations = 0 AS passed
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME check_name VALUE violations)"""

UNREGISTERED_MODELS = """
SELECT child_table, model_id, count(*) AS orphan_rows
FROM (SELECT 'customer_scores' AS child_table, model_id FROM customer_scores
      UNION ALL SELECT 'model_baselines', model_id FROM model_baselines
      UNION ALL SELECT 'scoring_runs', model_id FROM scoring_runs)
WHERE model_id NOT IN (SELECT model_id FROM training_runs)
GROUP BY ALL"""
