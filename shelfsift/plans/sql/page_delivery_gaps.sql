WITH logged AS (
    SELECT run_id, site_id, page_num, bool_or(outcome = 'ok') AS fetched
    FROM request_rows WHERE purpose = 'listing' AND page_num IS NOT NULL GROUP BY ALL
), delivered AS (
    SELECT run_id, site_id, page_num, count(DISTINCT (source, record_id)) AS readings, count(DISTINCT pos) AS places
    FROM tidied_rows GROUP BY ALL
)
SELECT run_id, site_id, page_num,
       CASE WHEN readings IS NULL THEN if(fetched, 'no_records', NULL) WHEN fetched IS NULL THEN 'not_logged'
            WHEN NOT fetched THEN 'not_fetched' WHEN readings > places THEN 'read_twice' END AS problem,
       coalesce(readings, 0) AS records, coalesce(places, 0) AS positions
FROM logged FULL JOIN delivered USING (run_id, site_id, page_num)
WHERE problem IS NOT NULL
