-- One row per request, with the attempt that decides it.
WITH decided AS (
    SELECT *, count(*) OVER request AS logged,
           least(min(attempt_no) FILTER (NOT retryable) OVER request, attempt_limit, logged) AS deciding_no,
           arg_min({'host': host, 'purpose': purpose, 'page_num': page_num, 'began': [at_us, attempt_id]}, attempt_no)
               OVER request AS opening
    FROM numbered_attempts
    WINDOW request AS (PARTITION BY run_id, site_id, url)
)
SELECT run_id, site_id, url, opening.*, attempt_no::INT AS attempts, status AS final_status,
       (logged - attempt_no)::INT AS extra_attempts,
       CASE WHEN status < 400 THEN 'ok' WHEN NOT retryable THEN 'refused'
            WHEN attempt_no = attempt_limit THEN 'exhausted' ELSE 'abandoned' END AS outcome
FROM decided
WHERE attempt_no = deciding_no
