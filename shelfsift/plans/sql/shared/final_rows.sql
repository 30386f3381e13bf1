-- The first valid row of each run and fingerprint, numbered within the run.
SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY place) AS ordinal
FROM (SELECT * FROM valid_rows QUALIFY place = min(place) OVER (PARTITION BY run_id, fingerprint))
