WITH readable AS (SELECT DISTINCT run_id, fingerprint, 'rejected' AS cause FROM checked_rows WHERE NOT cleaning_error)
SELECT run_id, fingerprint, baseline_run_id, source, name_or_title, source_url, coalesce(cause, 'absent') AS cause
FROM previous_sets ANTI JOIN final_rows USING (run_id, fingerprint) LEFT JOIN readable USING (run_id, fingerprint)
