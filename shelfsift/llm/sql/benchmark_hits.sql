WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL SELECT NULL, coalesce(item_id::VARCHAR, ''), text FROM benchmark
), split AS (
    SELECT doc_id, item_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), sized AS (
    SELECT *, unnest(if(item_id IS NOT NULL, [least(len(words), 10)],
                        (SELECT list(DISTINCT least(len(words), 10)) FROM split WHERE item_id IS NOT NULL))) AS width
    FROM split
), windows AS (
    SELECT doc_id, item_id, width, unnest(range(1, len(words) - width + 2)) AS start,
           unnest([array_to_string(words[first:first + width - 1], ' ')
                   FOR first IN range(1, len(words) - width + 2)]) AS passage
    FROM sized WHERE width > 0
), hits AS (
    SELECT found.doc_id, item.item_id, unnest(range(found.start, found.start + found.width)) AS word
    FROM windows found JOIN windows item USING (passage) WHERE found.doc_id IS NOT NULL AND item.item_id IS NOT NULL
), summed AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id)) AS items FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN summed USING (doc_id) WHERE item_id IS NULL
