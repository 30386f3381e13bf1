SELECT run_id, fingerprint, site_id, record_id, ordinal, source, name_or_title, category, price, rating, author, tags,
       source_url, scraped_at, description, availability, author_url
FROM final_rows
