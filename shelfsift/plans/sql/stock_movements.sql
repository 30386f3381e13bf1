WITH stocked AS (
    SELECT *, if(contains(lower(availability), 'out of stock'), 0,
                 TRY_CAST(regexp_extract(lower(availability), '\((\d{1,9}) available\)', 1) AS INT)) AS stock
    FROM offers
)
SELECT site_id, fingerprint, run_id, lag(run_id) OVER book AS previous_run_id,
       lag(stock) OVER book AS old_stock, stock AS new_stock,
       CASE WHEN stock = 0 THEN 'sold_out' WHEN old_stock = 0 THEN 'back_in_stock'
            WHEN stock > old_stock THEN 'up' ELSE 'down' END AS movement
FROM stocked
WHERE stock IS NOT NULL
WINDOW book AS (PARTITION BY site_id, fingerprint ORDER BY run_id)
QUALIFY old_stock <> stock
