WITH lines AS (SELECT DISTINCT run_id, unnest(['books', 'quotes', 'total']) AS source FROM checked_rows)
SELECT lines.run_id, lines.source, count(record_id) AS collected,
       count(*) FILTER (NOT cleaning_error) AS cleaned,
       count(*) FILTER (len(reasons) > 0) AS rejected,
       count(*) FILTER (len(reasons) = 0) - count(DISTINCT fingerprint) FILTER (len(reasons) = 0) AS duplicates_removed,
       count(DISTINCT fingerprint) FILTER (len(reasons) = 0) AS final_count,
       collected - rejected - duplicates_removed = final_count AS reconciles
FROM lines LEFT JOIN checked_rows c ON c.run_id = lines.run_id AND lines.source IN (c.source, 'total')
GROUP BY lines.run_id, lines.source
