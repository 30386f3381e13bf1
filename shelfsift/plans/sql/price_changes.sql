SELECT site_id, fingerprint, run_id, lag(run_id) OVER book AS previous_run_id, name_or_title,
       lag(price) OVER book AS old_price, price AS new_price,
       100 * (price - old_price) / nullif(old_price, 0) AS change_pct
FROM offers
WINDOW book AS (PARTITION BY site_id, fingerprint ORDER BY run_id)
QUALIFY old_price <> price
