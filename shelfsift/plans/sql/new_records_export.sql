SELECT run_id, fingerprint, ordinal, source, name_or_title, category, price, rating, author, tags,
       source_url, scraped_at, description, availability, author_url
FROM final_rows SEMI JOIN crawl_runs USING (run_id) ANTI JOIN previous_sets USING (run_id, fingerprint)
