-- Whether each run publishes its state, and which run published the state before it.
SELECT run_id, ended_at IS NOT NULL AND max_pages IS NULL AS published,
       max(run_id) FILTER (published) OVER (ORDER BY run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS baseline_run_id
FROM crawl_runs
