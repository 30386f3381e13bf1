-- Per run and wanted source, its dataset's fingerprints, and whether one has a price that the table cannot hold.
SELECT run_id, source, coalesce(list(fingerprint) FILTER (is_final), []) AS fingerprints,
       count(*) FILTER (is_final AND price >= 100000000) > 0 AS too_dear
FROM (SELECT run_id, sources, unnest(['books', 'quotes']) AS source FROM crawl_runs) wanted
LEFT JOIN taken_rows USING (run_id, source)
WHERE wanted.sources IN (source, 'both')
GROUP BY run_id, source
