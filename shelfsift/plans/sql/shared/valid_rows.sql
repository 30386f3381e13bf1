-- The rows that pass, with their place in their run's crawl order.
SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY source, site_id, page_num, pos, record_id) AS place
FROM checked_rows
WHERE len(reasons) = 0
