-- The checked rows that their run's options ask for, and which of them make the run's dataset.
SELECT *, len(reasons) = 0 AS is_valid,
       is_valid AND row_number() OVER (PARTITION BY run_id, fingerprint, is_valid
                                       ORDER BY source, site_id, page_num, pos, record_id) = 1 AS is_final
FROM checked_rows JOIN crawl_runs USING (run_id)
WHERE sources IN (source, 'both') AND (max_pages IS NULL OR page_num <= max_pages)
