WITH calendar AS (
    SELECT run_id, row_number() OVER (ORDER BY run_id) AS run_no, make_timestamp(epoch_us(started_at)) AS began,
           lead(began) OVER (ORDER BY run_id) AS next_began
    FROM crawl_runs
), stretches AS (
    SELECT *, run_no - row_number() OVER (
               PARTITION BY fingerprint, category, price, rating, tags, availability ORDER BY run_id) AS stretch
    FROM final_rows JOIN calendar USING (run_id)
)
SELECT fingerprint, row_number() OVER (PARTITION BY fingerprint ORDER BY min(run_id))::INT AS version,
       category, price, rating, tags, availability, min(run_id) AS first_run_id, max(run_id) AS last_run_id,
       first(began ORDER BY run_id) AS valid_from, last(next_began ORDER BY run_id) AS valid_to
FROM stretches
GROUP BY fingerprint, category, price, rating, tags, availability, stretch
