-- The match key and fingerprint of each imported record.
WITH keyed AS (
    SELECT row_id,
           [lower(regexp_replace(coalesce(part, ''), '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))
            FOR part IN if(source = 'quotes', [source, author, name_or_title], [source, name_or_title])] AS lowered,
           [regexp_replace(part, '[^\pL\pN_\pZ\t-\r\x1c-\x1f\x85]', '', 'g') FOR part IN lowered] AS bare,
           [trim(regexp_replace(part, '[\pZ\t-\r\x1c-\x1f\x85]+', ' ', 'g')) FOR part IN bare] AS key_parts
    FROM imported_records
)
SELECT row_id, array_to_string(key_parts, '|') AS match_key, sha256(match_key) AS fingerprint FROM keyed
