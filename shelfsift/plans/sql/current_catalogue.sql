WITH chosen AS (
    SELECT * FROM rated_crawls QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY complete DESC, run_id DESC) = 1
)
SELECT fingerprint, run_id, site_id, record_id, source, name_or_title, category, price, rating, author, tags,
       source_url, scraped_at, description, availability, author_url, complete,
       count(DISTINCT site_id) OVER (PARTITION BY fingerprint) AS site_count
FROM valid_rows JOIN chosen USING (run_id, site_id)
QUALIFY row_number() OVER (PARTITION BY fingerprint ORDER BY source, site_id, page_num, pos, record_id) = 1
