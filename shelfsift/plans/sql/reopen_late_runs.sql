-- Before the first call of the scheduled job, every run waits.
SELECT run_id, table_name, 'waiting' AS status, NULL::BIGINT AS rows_handled, coalesce(delivered, 0) AS rows_now,
       true AS is_due
FROM (SELECT run_id, unnest(['raw_books', 'raw_quotes', 'fetch_log']) AS table_name FROM crawl_runs)
LEFT JOIN (
    SELECT run_id, 'raw_books' AS table_name, count(*) AS delivered FROM raw_books GROUP BY run_id
    UNION ALL SELECT run_id, 'raw_quotes', count(*) FROM raw_quotes GROUP BY run_id
    UNION ALL SELECT run_id, 'fetch_log', count(*) FROM fetch_log GROUP BY run_id
) USING (run_id, table_name)
