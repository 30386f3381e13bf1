-- The summary of each whole run over delivered records. State and record table are off for a run with a page cap.
WITH totals AS (
    SELECT run_id, runs.max_pages IS NULL AS is_on, count(record_id) AS collected,
           count(*) FILTER (NOT cleaning_error) AS cleaned, count(*) FILTER (NOT is_valid) AS rejected,
           count(*) FILTER (is_valid AND NOT is_final) AS duplicates_removed, count(*) FILTER (is_final) AS final_count,
           CASE WHEN runs.max_pages IS NOT NULL THEN 'disabled'
                WHEN bool_or(is_final AND price >= 100000000) THEN 'failed' ELSE 'success' END AS status
    FROM crawl_runs runs LEFT JOIN taken_rows USING (run_id) GROUP BY run_id, runs.max_pages
), published AS (
    SELECT run_id, site_id FROM rated_crawls SEMI JOIN taken_rows USING (run_id, site_id) WHERE complete
), holdings AS (
    SELECT NULL::BIGINT AS since, site_id, fingerprint FROM state_entries
    UNION SELECT run_id, site_id, fingerprint FROM taken_rows JOIN published USING (run_id, site_id) WHERE is_valid
), baselines AS (
    SELECT later.run_id, site_id, max(published.run_id) AS since
    FROM totals later JOIN published ON published.run_id < later.run_id GROUP BY ALL
), known AS (
    SELECT DISTINCT totals.run_id, fingerprint
    FROM totals JOIN holdings ON is_on LEFT JOIN baselines USING (run_id, site_id)
    WHERE holdings.since IS NOT DISTINCT FROM baselines.since
), kept AS (
    SELECT run_id, fingerprint, status FROM taken_rows JOIN totals USING (run_id) WHERE is_final
), arrivals AS (
    SELECT min(run_id) AS run_id FROM kept ANTI JOIN stored_records USING (fingerprint)
    WHERE status = 'success' GROUP BY fingerprint
), counted AS (
    SELECT *, (SELECT count(*) FROM request_rows WHERE run_id = t.run_id AND purpose <> 'robots' AND outcome <> 'ok')
              AS failed_pages,
           (SELECT count(*) FROM published WHERE run_id = t.run_id) AS sites_published,
           (SELECT count(*) FROM known WHERE run_id = t.run_id) AS known_before,
           (SELECT count(*) FROM known JOIN kept USING (run_id, fingerprint) WHERE run_id = t.run_id) AS unchanged,
           if(status = 'success', (SELECT count(*) FROM arrivals WHERE run_id = t.run_id), NULL) AS inserted,
           (SELECT count(*) FROM stored_records)
               + (SELECT count(*) FROM arrivals WHERE run_id <= t.run_id) AS stored_rows
    FROM totals t
)
SELECT run_id, collected, cleaned, rejected, duplicates_removed, final_count,
       collected = rejected + duplicates_removed + final_count AS reconciles, failed_pages,
       failed_pages > 0 OR NOT is_on AS had_failures, sites_published,
       if(is_on, final_count - unchanged, 0) AS new_records, unchanged AS unchanged_records,
       known_before - unchanged AS no_longer_present, status, inserted, final_count - inserted AS updated, stored_rows,
       final_count > 0 AS succeeded
FROM counted
