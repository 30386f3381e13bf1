SELECT run_id, site_id, source, count(*) AS collected, count(*) FILTER (NOT cleaning_error) AS cleaned,
       count(*) FILTER (len(reasons) > 0) AS rejected, count(*) FILTER (len(reasons) = 0) AS valid,
       make_timestamp(epoch_us(max(collected_at))) AS last_collected_at
FROM checked_rows
GROUP BY ALL
