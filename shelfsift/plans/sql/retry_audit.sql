SELECT attempt_id, attempt_no::INT AS attempt_no,
       at_us - lag(at_us + coalesce(elapsed_ms, 0)::BIGINT * 1000) OVER request AS waited_us,
       if(attempt_no = 2, 0, least(pow(2, attempt_no - 2), 120))::INT AS backoff_seconds,
       waited_us < backoff_seconds * 1000000 AS too_soon, NOT lag(retryable) OVER request AS needless,
       attempt_no > attempt_limit AS over_limit
FROM numbered_attempts
WINDOW request AS (PARTITION BY run_id, site_id, url ORDER BY attempt_no)
QUALIFY attempt_no > 1
