-- A first call, with both sources readable.
WITH judged AS (
    SELECT *, bool_or(too_dear) OVER (PARTITION BY run_id) AS fails FROM source_loads
), arrivals AS (
    SELECT source, min(run_id) AS run_id
    FROM (SELECT run_id, source, unnest(fingerprints) AS fingerprint FROM judged WHERE NOT fails)
    ANTI JOIN stored_records USING (fingerprint) GROUP BY source, fingerprint
), counted AS (
    SELECT *,
           if(fails, NULL, (SELECT count(*) FROM arrivals WHERE run_id = j.run_id AND source = j.source)) AS inserted,
           (SELECT count(*) FROM stored_records)
               + (SELECT count(*) FROM arrivals WHERE run_id <= j.run_id) AS stored_rows
    FROM judged j
)
SELECT run_id, source, if(fails, 'failed', 'loaded') AS status, inserted, len(fingerprints) - inserted AS updated,
       stored_rows
FROM counted
