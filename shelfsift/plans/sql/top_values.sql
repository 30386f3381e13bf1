WITH written AS (
    SELECT 'category' AS field, category AS text FROM imported_records WHERE source = 'books'
    UNION ALL SELECT 'author', author FROM imported_records WHERE source = 'quotes'
    UNION ALL SELECT 'tag', unnest(string_split(tags, ';')) FROM imported_records WHERE source = 'quotes'
), trimmed AS (
    SELECT field, regexp_replace(text, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') AS value
    FROM written
)
SELECT field, row_number() OVER (PARTITION BY field ORDER BY count(*) DESC, value)::INT AS rank, value,
       count(*) AS occurrences, count(*) OVER (PARTITION BY field) AS distinct_values
FROM trimmed
WHERE value <> ''
GROUP BY field, value
QUALIFY rank <= 10
