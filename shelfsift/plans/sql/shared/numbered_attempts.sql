-- Each attempt once, numbered within its request, with its run's limit and delay.
SELECT attempt.*,
       row_number() OVER (PARTITION BY run_id, site_id, url ORDER BY requested_at, attempt_id) AS attempt_no,
       status IS NULL OR status IN (429, 500, 502, 503, 504) AS retryable,
       if(retries >= 0, retries::BIGINT + 1, 4) AS attempt_limit,
       greatest(coalesce(delay_ms, 500), 0)::BIGINT * 1000 AS delay_us,
       epoch_us(requested_at) AS at_us
FROM (SELECT DISTINCT * FROM fetch_log) attempt LEFT JOIN crawl_runs USING (run_id)
