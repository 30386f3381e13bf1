-- The fingerprints that each run is compared with, and their record if a run published them.
SELECT b.run_id, baseline_run_id, fingerprint, source, name_or_title, source_url
FROM run_baselines b JOIN final_rows f ON f.run_id = b.baseline_run_id
UNION
SELECT run_id, NULL, fingerprint, NULL, NULL, NULL
FROM run_baselines JOIN state_entries ON baseline_run_id IS NULL
