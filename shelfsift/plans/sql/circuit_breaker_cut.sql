WITH listed AS (
    SELECT *, outcome <> 'ok' AS failed, row_number() OVER (PARTITION BY run_id, site_id ORDER BY page_num, url) AS n
    FROM request_rows WHERE purpose = 'listing' AND page_num IS NOT NULL
), counted AS (
    SELECT *, n - max(if(failed, 0, n)) OVER (PARTITION BY run_id, site_id ORDER BY n) AS streak FROM listed
)
SELECT run_id, site_id, url, page_num, failed, streak,
       coalesce(n = trip, false) AS tripped, coalesce(n <= trip, true) AS kept
FROM (SELECT *, min(n) FILTER (streak = 3) OVER (PARTITION BY run_id, site_id) AS trip FROM counted)
