WITH fetched AS (
    SELECT DISTINCT run_id, site_id, page_num, true AS was_fetched
    FROM fetch_log WHERE purpose = 'listing' AND page_num IS NOT NULL AND status < 400
), delivered AS (
    SELECT DISTINCT run_id, site_id, page_num, true AS was_delivered FROM tidied_rows
), matched AS (
    SELECT *, was_fetched AND was_delivered AS finished,
           count(*) FILTER (finished AND page_num >= 1) OVER (PARTITION BY run_id, site_id ORDER BY page_num) AS so_far
    FROM fetched FULL JOIN delivered USING (run_id, site_id, page_num)
)
SELECT run_id, site_id, count(was_fetched) AS pages_fetched, count(was_delivered) AS pages_delivered,
       count(finished) AS pages_finished,
       (1 + count(*) FILTER (page_num >= 1 AND page_num = so_far))::INT AS resume_page
FROM matched
GROUP BY ALL
