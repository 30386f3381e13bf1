-- Each site's first valid listing of each book in each run.
SELECT * FROM valid_rows
WHERE source = 'books'
QUALIFY place = min(place) OVER (PARTITION BY site_id, fingerprint, run_id)
