WITH timed AS (
    SELECT *, at_us - lag(at_us) OVER on_host AS gap_us,
           count(*) OVER (on_host RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING) AS in_minute
    FROM numbered_attempts
    WINDOW on_host AS (PARTITION BY run_id, host ORDER BY at_us)
)
SELECT run_id, host, count(*) AS attempts, count(*) FILTER (status = 429) AS throttled,
       count(*) FILTER (gap_us < delay_us) AS too_close, min(gap_us) AS min_gap_us, max(in_minute) AS peak_per_minute,
       median(elapsed_ms::DOUBLE) AS median_elapsed_ms
FROM timed
GROUP BY ALL
