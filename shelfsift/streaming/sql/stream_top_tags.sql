SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY count(*) DESC, tag)::INT AS rank, tag, count(*) AS quotes
FROM (SELECT DISTINCT run_id, fingerprint, unnest(tag_items) AS tag FROM valid_rows)
GROUP BY run_id, tag
QUALIFY rank <= 10
