WITH latest AS (SELECT * FROM final_rows QUALIFY run_id = max(run_id) OVER (PARTITION BY fingerprint)),
uses AS (
    SELECT *, count(*) OVER (PARTITION BY tag) AS quotes
    FROM (SELECT fingerprint, unnest(list_distinct(tag_items)) AS tag FROM latest)
)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS together, a.quotes AS quotes_a, b.quotes AS quotes_b,
       count(*) / (a.quotes + b.quotes - count(*)) AS jaccard
FROM uses a JOIN uses b ON a.fingerprint = b.fingerprint AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.quotes, b.quotes
HAVING count(*) >= 2
