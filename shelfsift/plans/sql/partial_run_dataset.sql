SELECT run_id, fingerprint, site_id, page_num, record_id, source, name_or_title, category, price, rating, author, tags,
       source_url, scraped_at, if(with_details, description, NULL) AS description, availability, author_url,
       max_pages IS NOT NULL AS incomplete
FROM valid_rows JOIN crawl_runs USING (run_id)
WHERE sources IN (source, 'both') AND (max_pages IS NULL OR page_num <= max_pages)
QUALIFY place = min(place) OVER (PARTITION BY run_id, fingerprint)
