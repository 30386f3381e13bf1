-- Each delivered crawl, and whether it is complete: no page failed, and its run had no page cap.
SELECT run_id, site_id, max_pages IS NULL AND failed IS NULL AS complete
FROM (SELECT run_id, site_id FROM raw_books UNION SELECT run_id, site_id FROM raw_quotes)
LEFT JOIN crawl_runs USING (run_id)
LEFT JOIN (
    SELECT DISTINCT run_id, site_id, true AS failed FROM request_rows WHERE purpose <> 'robots' AND outcome <> 'ok'
) USING (run_id, site_id)
