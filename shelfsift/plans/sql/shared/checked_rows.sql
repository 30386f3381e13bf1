-- The cleaned rows with their reasons and fingerprint. DuckDB's lower() needs help with the final sigma.
WITH keyed AS (
    SELECT *,
           [lower(regexp_replace(coalesce(part, ''), '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))
            FOR part IN if(source = 'books', [source, name_or_title], [source, author, name_or_title])] AS lowered,
           [trim(regexp_replace(regexp_replace(part, '[^\pL\pN_ ]', '', 'g'), ' +', ' ', 'g'))
            FOR part IN lowered] AS key_parts
    FROM cleaned_rows
)
SELECT * EXCLUDE (lowered),
       sha256(array_to_string(key_parts, '|')) AS fingerprint,
       [trim(tag) FOR tag IN string_split(coalesce(tags, ''), ';') IF trim(tag) <> ''] AS tag_items,
       if(cleaning_error, ['cleaning_error'], list_filter([
           if(name_or_title IS NULL, 'missing_name_or_title', NULL),
           if(source_url IS NULL, 'invalid_source_url', NULL),
           if(source = 'books' AND price IS NULL, 'invalid_price', NULL),
           if(source = 'books' AND rating IS NULL, 'invalid_rating', NULL),
           if(source = 'books' AND category IS NULL, 'missing_category', NULL),
           if(source = 'quotes' AND author IS NULL, 'missing_author', NULL)
       ], lambda code: code IS NOT NULL)) AS reasons
FROM keyed
