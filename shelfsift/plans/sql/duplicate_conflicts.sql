SELECT run_id, fingerprint, source, arg_min(record_id, place) AS kept_record_id,
       arg_min(name_or_title, place) AS name_or_title, count(*) AS copies, count(DISTINCT site_id) AS site_count,
       count(DISTINCT source_url) AS url_count, count(DISTINCT name_or_title) AS spelling_count,
       min(price) AS min_price, max(price) AS max_price
FROM valid_rows
GROUP BY run_id, fingerprint, source
HAVING count(*) > 1
