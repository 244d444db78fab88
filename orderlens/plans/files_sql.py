"""DuckDB reference queries for the file plans that do not parse file contents."""

from __future__ import annotations

_DIGESTS = r"""
SELECT lower(regexp_replace(file_name, '\.[^.]*$', '')) AS source_name,
       regexp_extract(file_name, '\.[^.]*$') AS extension,
       regexp_replace(replace(lower(regexp_replace(feed_name, '^[\t-\r\pZ]+|[\t-\r\pZ]+$', '', 'g')), ' ', '_'),
                      '[^a-z0-9_]', '', 'g') AS feed_slug,
       file_id, received_at, sha256(content) AS sha256
FROM source_files WHERE content IS NOT NULL"""

FILE_MANIFEST = """
SELECT file_id, file_name, octet_length(content) AS size_bytes, sha256(content) AS sha256,
       nullif(count(content) OVER (PARTITION BY content), 0) AS copies
FROM source_files"""

NEWEST_FILES = f"""
SELECT *, count(*) OVER (PARTITION BY source_name, extension, feed_slug) AS file_count
FROM ({_DIGESTS})
QUALIFY 1 = row_number() OVER (
    PARTITION BY source_name, extension, feed_slug ORDER BY received_at DESC, file_id DESC)"""

_ARRIVAL_WINDOW = "WINDOW arrival AS (PARTITION BY source_name, extension, feed_slug ORDER BY received_at, file_id)"

SNAPSHOT_VERSIONS = f"""
WITH compared AS (SELECT *, sha256 IS DISTINCT FROM lag(sha256) OVER arrival AS is_new FROM ({_DIGESTS}) {_ARRIVAL_WINDOW})
SELECT file_id, sha256, is_new, (sum(is_new::INT) OVER arrival)::INT AS snapshot_no,
       last_value(CASE WHEN is_new THEN file_id END IGNORE NULLS) OVER arrival AS snapshot_file_id
FROM compared {_ARRIVAL_WINDOW}"""

TYPED_CELLS = r"""
WITH trimmed AS (
    SELECT *, trim(quantity, ' ') AS q, trim(invoicedate, ' ') AS d,
           trim(unitprice, ' ') AS p, trim(customerid, ' ') AS c
    FROM sheet_rows
), typed AS (
    SELECT * REPLACE (
        CASE WHEN q SIMILAR TO '[+-]?\d+(\.0+)?' THEN try_cast(split_part(q, '.', 1) AS INT) END AS quantity,
        CASE WHEN d SIMILAR TO '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?)?' AND d NOT LIKE '0000%'
             THEN try_cast(d || substr(' 00:00:00', length(d) - 9) AS TIMESTAMP) END AS invoicedate,
        CASE WHEN p SIMILAR TO '[+-]?\d+(\.\d+)?'
             THEN try_cast(round(try_cast(regexp_extract(p, '[^.]*(\.\d{1,7})?') AS DECIMAL(38, 7)), 6)
                           AS DECIMAL(18, 6))
             END AS unitprice,
        CASE WHEN c SIMILAR TO '[+-]?\d+(\.0+)?' THEN try_cast(split_part(c, '.', 1) AS BIGINT) END AS customerid)
    FROM trimmed
)
SELECT * EXCLUDE (q, d, p, c),
       concat_ws(',', CASE WHEN q <> '' AND quantity IS NULL THEN 'quantity' END,
                      CASE WHEN d <> '' AND invoicedate IS NULL THEN 'invoicedate' END,
                      CASE WHEN p <> '' AND unitprice IS NULL THEN 'unitprice' END,
                      CASE WHEN c <> '' AND customerid IS NULL THEN 'customerid' END) AS malformed_columns
FROM typed"""
