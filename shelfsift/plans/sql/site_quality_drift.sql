WITH crawls AS (
    SELECT run_id, site_id, count(*) AS collected, count(*) FILTER (len(reasons) > 0) AS rejected
    FROM checked_rows GROUP BY ALL
), leaders AS (
    SELECT run_id, site_id, top_reason
    FROM (SELECT *, unnest(reasons) AS top_reason FROM checked_rows)
    GROUP BY run_id, site_id, top_reason
    QUALIFY row_number() OVER (PARTITION BY run_id, site_id ORDER BY count(*) DESC, top_reason) = 1
)
SELECT run_id, site_id, collected, rejected, rejected / collected AS reject_share, top_reason,
       lag(collected) OVER site AS previous_collected, lag(reject_share) OVER site AS previous_share,
       coalesce(reject_share >= 0.25 AND previous_share < 0.25, false) AS rejects_jumped,
       coalesce(collected < previous_collected / 2, false) AS volume_dropped
FROM crawls LEFT JOIN leaders USING (run_id, site_id)
WINDOW site AS (PARTITION BY site_id ORDER BY run_id)
