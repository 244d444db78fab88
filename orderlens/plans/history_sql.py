"""DuckDB SQL equivalents of the history plans."""

from __future__ import annotations

from orderlens.plans.staging_sql import IS_SALE

_LINE_TEXT = """concat(
    trim(invoiceno, ' '), '||', trim(stockcode, ' '), '||', trim(description, ' '), '||', quantity, '||',
    strftime(invoicedate, '%Y-%m-%d %H:%M:%S'), '||', unitprice, '||', customerid, '||', trim(country, ' '))"""

_LOOK_BACK_LINES = f"""
(SELECT batch_no, max(max(invoicedate)) OVER (ORDER BY batch_no) AS boundary FROM raw_orders GROUP BY batch_no)
LEFT JOIN (SELECT batch_no AS delivered_in, invoicedate, md5({_LINE_TEXT}) AS digest FROM raw_orders)
  ON delivered_in <= batch_no AND invoicedate >= boundary - INTERVAL 30 DAY AND invoicedate < boundary"""

LOOK_BACK_DIGESTS = f"""
SELECT batch_no, boundary, count(digest) AS line_count,
       sum(('0x' || digest[1:15])::BIGINT)::DECIMAL(38, 0) AS digest_high,
       sum(('0x' || digest[16:30])::BIGINT)::DECIMAL(38, 0) AS digest_low
FROM {_LOOK_BACK_LINES} GROUP BY batch_no, boundary"""

LOOK_BACK_FINGERPRINTS = f"""
SELECT batch_no, boundary, count(digest) AS line_count, md5(string_agg(digest, '' ORDER BY digest)) AS fingerprint
FROM {_LOOK_BACK_LINES} GROUP BY batch_no, boundary"""

REVISION_IMPACT = f"""
WITH revisions AS (SELECT list(DISTINCT revision_no) AS numbers FROM revised_orders),
before AS (SELECT *, unnest((SELECT numbers FROM revisions)) AS revision_no FROM raw_orders),
sides AS (
    SELECT revision_no, invoicedate, {_LINE_TEXT} AS line, 1 AS was,
           (NOT EXISTS (FROM revised_orders r
                        WHERE r.revision_no = b.revision_no AND r.invoiceno = b.invoiceno))::INT AS stays
    FROM before b
    UNION ALL SELECT revision_no, invoicedate, {_LINE_TEXT}, 0, 1 FROM revised_orders
), counted AS (
    SELECT revision_no, line, sum(was) AS was, sum(stays) AS stays,
           CASE WHEN invoicedate < (SELECT max(invoicedate) FROM raw_orders) - INTERVAL 30 DAY THEN 'older'
                WHEN invoicedate < (SELECT max(invoicedate) FROM raw_orders) THEN 'look_back' END AS age
    FROM sides GROUP BY revision_no, line, age
)
SELECT revision_no,
       coalesce(sum(was) FILTER (age = 'look_back'), 0)::BIGINT AS lines_before,
       coalesce(sum(stays) FILTER (age = 'look_back'), 0)::BIGINT AS lines_after,
       lines_before = 0 OR count(*) FILTER (age = 'look_back' AND was <> stays) > 0 AS rebuild,
       count(*) FILTER (age = 'older' AND was <> stays) > 0 AS older_change
FROM counted GROUP BY revision_no"""

CHANGED_DAYS = f"""
WITH sides AS (
    SELECT invoicedate, {_LINE_TEXT} AS line, 1 AS was,
           (NOT EXISTS (FROM revised_orders later WHERE later.invoiceno = o.invoiceno))::INT AS stays
    FROM raw_orders o
    UNION ALL
    SELECT invoicedate, {_LINE_TEXT}, 0,
           (NOT EXISTS (FROM revised_orders later
                        WHERE later.invoiceno = r.invoiceno AND later.revision_no > r.revision_no))::INT
    FROM revised_orders r
), counted AS (
    SELECT invoicedate::DATE AS order_date, line, sum(was) AS was, sum(stays) AS stays
    FROM sides WHERE invoicedate IS NOT NULL GROUP BY 1, 2
)
SELECT order_date, sum(was)::BIGINT AS old_lines, sum(stays)::BIGINT AS new_lines,
       sum(greatest(was - stays, 0))::BIGINT AS removed_lines, sum(greatest(stays - was, 0))::BIGINT AS added_lines
FROM counted GROUP BY order_date HAVING bool_or(was <> stays)"""

ARRIVAL_AUDIT = f"""
WITH batches AS (
    SELECT batch_no,
           max(max(invoicedate)) OVER (ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS boundary
    FROM raw_orders GROUP BY batch_no
)
SELECT batch_no,
       CASE WHEN invoicedate IS NULL THEN 'undated'
            WHEN boundary IS NULL OR invoicedate >= boundary THEN 'on_time'
            WHEN invoicedate >= boundary - INTERVAL 30 DAY THEN 'look_back'
            ELSE 'too_late' END AS arrival,
       count(*) AS line_count, count(*) FILTER ({IS_SALE}) AS valid_lines,
       (max(date_part('day', boundary - invoicedate)) FILTER (invoicedate < boundary))::INT AS max_days_late
FROM raw_orders JOIN batches USING (batch_no)
GROUP BY 1, 2"""

LAST_EVENTS = "SELECT DISTINCT ON (load_id) * FROM load_run_events ORDER BY load_id, event_id DESC"

RUN_RECORDS = f"""
WITH opening AS (
    SELECT DISTINCT ON (load_id) * FROM load_run_events WHERE status = 'running' ORDER BY load_id, event_id
), success AS (
    SELECT DISTINCT ON (load_id) * FROM load_run_events WHERE status = 'success' ORDER BY load_id, event_id DESC
)
SELECT load_id, closing.feed_name, closing.status, opening.event_at AS started_at,
       CASE WHEN closing.status IN ('success', 'failed') THEN closing.event_at END AS finished_at,
       success.watermark_value, success.boundary_date, success.historical_hash,
       success.rows_in_stg, success.rows_loaded_to_dwh, success.rows_skipped_in_dwh,
       CASE WHEN closing.status = 'failed' THEN closing.error_message END AS error_message
FROM ({LAST_EVENTS}) closing LEFT JOIN opening USING (load_id) LEFT JOIN success USING (load_id)"""

RESUME_POINTS = f"""
WITH newest AS (
    SELECT DISTINCT ON (feed_name) * FROM ({LAST_EVENTS}) WHERE status = 'success'
    ORDER BY feed_name, event_at DESC NULLS LAST, load_id DESC
)
SELECT feed_name, load_id, event_at AS finished_at, watermark_value, boundary_date, historical_hash
FROM (SELECT DISTINCT feed_name FROM load_run_events) LEFT JOIN newest USING (feed_name)"""
