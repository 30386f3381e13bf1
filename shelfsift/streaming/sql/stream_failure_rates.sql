SELECT host, time_bucket(INTERVAL 10 MINUTE, make_timestamp(at_us)) AS window_start, count(*) AS attempts,
       count(*) FILTER (status IS NULL OR status >= 400) AS failures, count(*) FILTER (status = 429) AS throttled,
       failures / attempts AS failure_share, max(elapsed_ms) AS max_elapsed_ms,
       failures >= 3 AND failure_share >= 0.25 AS alert
FROM numbered_attempts
GROUP BY host, window_start
