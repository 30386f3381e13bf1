SELECT fingerprint, source, name_or_title, make_timestamp(epoch_us(s.last_seen_at)) AS last_seen_at,
       floor(((SELECT epoch_us(max(started_at)) FROM crawl_runs) - epoch_us(s.last_seen_at)) / 86400e6)::BIGINT
           AS days_unseen,
       source = 'books' AND source_url IN (SELECT source_url FROM valid_rows WHERE source = 'books') AS url_still_listed
FROM stored_records s ANTI JOIN valid_rows USING (fingerprint)
