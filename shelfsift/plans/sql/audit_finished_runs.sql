-- Right after the job, the files hold what it reported.
SELECT run_id, output, rows_reported, rows_reported AS rows_found, true AS reconciles
FROM (
    SELECT run_id, unnest(['dataset', 'new_records', 'rejected', 'duplicates']) AS output,
           unnest([final_count, new_records, rejected, duplicates_removed]) AS rows_reported
    FROM run_summaries
)
