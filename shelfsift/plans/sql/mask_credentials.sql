WITH split AS (
    SELECT *, regexp_extract(url, '^([A-Za-z][A-Za-z0-9+.-]*://[^/?#:]*):[^/?#]*@(\[[^\]]*\]|[^/?#:]*)((?s).*)',
                             ['account', 'host', 'rest']) AS parts
    FROM fetch_log
)
SELECT DISTINCT attempt_id,
       if(parts.account = '', url, parts.account || ':***@' || lower(parts.host) || parts.rest) AS masked_url,
       parts.account <> '' AS had_password
FROM split
