WITH rejects AS (
    SELECT *, count(*) OVER (PARTITION BY run_id, source) AS rejected FROM checked_rows WHERE len(reasons) > 0
)
SELECT run_id, source, reason, count(*) AS records, count(*) FILTER (len(reasons) = 1) AS only_reason, rejected
FROM (SELECT *, unnest(reasons) AS reason FROM rejects)
GROUP BY ALL
