WITH compared AS (
    SELECT run_id, f.fingerprint IS NOT NULL AS now, p.fingerprint IS NOT NULL AS before
    FROM final_rows f FULL JOIN previous_sets p USING (run_id, fingerprint)
)
SELECT run_id, baseline_run_id, count(*) FILTER (NOT before) AS new_records,
       count(*) FILTER (now AND before) AS unchanged_records, count(*) FILTER (NOT now) AS no_longer_present, published
FROM run_baselines LEFT JOIN compared USING (run_id)
GROUP BY ALL
