WITH authors AS (
    SELECT run_id, author, count(*) AS quotes, count(*) FILTER (len(tag_items) = 0) AS untagged
    FROM final_rows WHERE source = 'quotes' GROUP BY ALL
), uses AS (
    SELECT run_id, author, tag, count(*) AS tagged
    FROM (SELECT *, unnest(list_distinct(tag_items)) AS tag FROM final_rows) GROUP BY ALL
)
SELECT run_id, author, quotes, untagged, count(tag) AS distinct_tags,
       first(tag ORDER BY tagged DESC, tag) AS top_tag, coalesce(max(tagged), 0) AS top_tag_quotes
FROM authors LEFT JOIN uses USING (run_id, author)
GROUP BY ALL
