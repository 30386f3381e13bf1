-- The last loaded run is taken back: each of its records goes, or returns to its latest sighting before.
WITH loaded AS (
    SELECT run_id, started_at FROM crawl_runs
    ANTI JOIN (SELECT run_id FROM final_rows WHERE price >= 100000000) USING (run_id)
), sightings AS (
    SELECT run_id, run_id = (SELECT max(run_id) FROM loaded) AS is_bad, fingerprint, source, name_or_title, category,
           price::DECIMAL(10, 2) AS price, rating::SMALLINT AS rating, author, tags, source_url,
           scraped_at[:19]::TIMESTAMP AS scraped_at, description, availability, author_url,
           epoch_us(started_at) AS first_us, epoch_us(started_at) AS last_us
    FROM final_rows JOIN loaded USING (run_id)
    UNION ALL
    SELECT NULL, false, fingerprint, source, name_or_title, category, price, rating, author, tags, source_url,
           make_timestamp(epoch_us(scraped_at)), description, availability, author_url,
           epoch_us(first_seen_at), epoch_us(last_seen_at)
    FROM stored_records
)
SELECT * EXCLUDE (run_id, is_bad, first_us, last_us),
       make_timestamp(first_value(first_us) OVER (record ORDER BY run_id NULLS FIRST)) AS first_seen_at,
       make_timestamp(last_us) AS last_seen_at, if(is_bad, 'removed', 'reverted') AS action
FROM sightings
WINDOW record AS (PARTITION BY fingerprint)
QUALIFY bool_or(is_bad) OVER record AND row_number() OVER (record ORDER BY is_bad, run_id DESC NULLS LAST) = 1
