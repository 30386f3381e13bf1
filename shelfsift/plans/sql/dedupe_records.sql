SELECT row_id, fingerprint, row_number() OVER (alike ORDER BY row_id) AS occurrence, occurrence > 1 AS is_duplicate,
       min(row_id) OVER alike AS kept_row_id, count(*) OVER alike AS copies
FROM imported_keys
WINDOW alike AS (PARTITION BY fingerprint)
