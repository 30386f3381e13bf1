WITH texts AS (
    SELECT row_number() OVER () AS document, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), uses AS (
    SELECT document, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), kept AS (
    SELECT lang, term FROM uses GROUP BY ALL HAVING count(DISTINCT document) >= 30
), sources AS (
    SELECT DISTINCT lang, source FROM texts
), counts AS (
    SELECT lang, source, term, count(document)::HUGEINT AS n
    FROM sources JOIN kept USING (lang) LEFT JOIN uses USING (lang, source, term) GROUP BY ALL
), of_source AS (
    SELECT *, 1 + 1000000000 * (n + 5) // sum(n + 5) OVER (PARTITION BY lang, source) AS p FROM counts
), of_language AS (
    SELECT lang, term, 1 + 1000000000 * (sum(n) + 5) // sum(sum(n) + 5) OVER (PARTITION BY lang) AS q
    FROM counts GROUP BY lang, term
), distances AS (
    SELECT own.lang, own.source, other.source AS item, sum(abs(own.p - other.p)) AS value
    FROM of_source own JOIN of_source other USING (lang, term) GROUP BY ALL
), pairs AS (
    SELECT own.lang, own.source, other.source AS item
    FROM sources own JOIN sources other ON own.lang = other.lang AND own.source <> other.source
), parts AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM pairs LEFT JOIN distances USING (lang, source, item)
    UNION ALL
    SELECT lang, source, 'term', term, p - q FROM of_source JOIN of_language USING (lang, term) WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INTEGER AS rank
FROM parts QUALIFY part = 'pair' OR rank <= 50
