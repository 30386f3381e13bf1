WITH tried AS (
    SELECT run_id, site_id, page_num, count(*) FILTER (status < 400) = 0 AS down
    FROM fetch_log WHERE purpose = 'listing' AND page_num IS NOT NULL GROUP BY ALL
), triples AS (
    SELECT *,
           count(*) FILTER (down) OVER (PARTITION BY run_id, site_id ORDER BY page_num RANGE 2 PRECEDING) = 3 AS trips
    FROM tried
)
SELECT run_id, site_id, tripped_page, count(*) FILTER (down) AS pages_down,
       count(*) FILTER (page_num > tripped_page) AS pages_after
FROM (SELECT *, min(page_num) FILTER (trips) OVER (PARTITION BY run_id, site_id) AS tripped_page FROM triples)
WHERE tripped_page IS NOT NULL
GROUP BY ALL
