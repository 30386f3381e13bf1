WITH checked AS (SELECT *, purpose <> 'robots' AND outcome <> 'ok' AS failed FROM request_rows)
SELECT run_id, site_id, count(*) FILTER (purpose <> 'robots') AS requests, count(*) FILTER (failed) AS failed_count,
       coalesce(list(url ORDER BY began) FILTER (failed), []) AS failed_urls,
       bool_or(failed OR max_pages IS NOT NULL) AS had_failures
FROM checked LEFT JOIN crawl_runs USING (run_id)
GROUP BY run_id, site_id
