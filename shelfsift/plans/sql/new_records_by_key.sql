WITH keyed AS (
    SELECT DISTINCT source, record_id, run_id, if(source = 'books', source_url, key_parts[-1]) AS record_key,
           name_or_title, dense_rank() OVER (PARTITION BY source ORDER BY run_id) AS delivery
    FROM valid_rows
)
SELECT * EXCLUDE (delivery)
FROM keyed
ANTI JOIN (SELECT source, record_key, delivery + 1 AS delivery FROM keyed) USING (source, record_key, delivery)
