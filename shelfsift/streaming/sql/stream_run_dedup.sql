-- For rows that all arrive in one batch, where the first in crawl order is passed on.
SELECT run_id, fingerprint, source, site_id, record_id, name_or_title, count(*) OVER same - 1 AS duplicates
FROM valid_rows WINDOW same AS (PARTITION BY run_id, fingerprint) QUALIFY place = min(place) OVER same
