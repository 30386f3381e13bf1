-- The strings and integers in the list of each readable state file.
WITH parsed AS (SELECT *, TRY_CAST(body AS JSON) AS document FROM state_files WHERE json_valid(body)),
lists AS (
    SELECT *, if(json_type(document) = 'OBJECT', json_extract(document, '$.fingerprints'), document) AS list FROM parsed
),
entries AS (SELECT file_id, site_id, unnest(json_extract(list, '$[*]')) AS entry FROM lists)
SELECT DISTINCT file_id, json_extract_string(entry, '$') AS fingerprint, site_id
FROM entries
WHERE json_type(entry) IN ('VARCHAR', 'BIGINT', 'UBIGINT')
