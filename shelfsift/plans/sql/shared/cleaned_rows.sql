-- The delivered rows with their canonical columns and cleaning_error.
WITH merged AS (
    SELECT *,
           regexp_extract(tidy_page, '^[A-Za-z][A-Za-z0-9+.-]*:(//[^/?#]*)?') AS origin,
           coalesce(origin <> '' AND tidy_link[1] NOT IN ('?', '#'), false) AS has_new_path,
           CASE WHEN coalesce(origin, '') = '' OR regexp_matches(tidy_link, '^[A-Za-z][A-Za-z0-9+.-]*:') THEN ''
                WHEN starts_with(tidy_link, '//') THEN split_part(origin, ':', 1) || ':'
                WHEN starts_with(tidy_link, '/') THEN origin
                WHEN starts_with(tidy_link, '?') THEN regexp_extract(tidy_page, '^[^?#]*')
                WHEN starts_with(tidy_link, '#') THEN split_part(tidy_page, '#', 1)
                ELSE origin || coalesce(nullif(regexp_extract(tidy_page[length(origin) + 1:], '^[^?#]*/'), ''), '/')
           END || tidy_link AS joined,
           regexp_extract(joined, '^([^:]*:(?://[^/?#]*)?)([^?#]*)(.*)', ['head', 'path', 'tail']) AS parts
    FROM tidied_rows
), resolved AS (
    SELECT *,
           list_reduce(
               [''] || regexp_extract_all(regexp_replace(parts.path, '/\.\.?$', '\0/'), '/[^/]*'),
               lambda kept, step: CASE step WHEN '/.' THEN kept
                                            WHEN '/..' THEN regexp_replace(kept, '/[^/]*$', '')
                                            ELSE kept || step END
           ) AS plain_path,
           [tidy_page, if(has_new_path, parts.head || plain_path || parts.tail, joined), tidy_link] AS addresses,
           [regexp_extract(url, '^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)', 1) FOR url IN addresses] AS authorities,
           [contains(authority, '[') <> contains(authority, ']') FOR authority IN authorities] AS malformed,
           list_transform(addresses, lambda url, n: if(
               regexp_matches(url, '(?i)^https?://[^/?#]') AND NOT malformed[n],
               lower(split_part(url, ':', 1))
                   || regexp_replace(url, '^[^:]*([^?#]*)(?:(\?[^#]+)|\??)(?:(#.+)|#?)', '\1\2\3'),
               NULL
           )) AS normal,
           tidy_page IS NOT NULL AND tidy_link IS NOT NULL AND (malformed[1] OR malformed[3]) AS cleaning_error,
           [lower(trim(regexp_replace(tag, '[\pZ\t-\r\x1c-\x1f\x85]+', ' ', 'g'))) FOR tag IN tags_raw] AS tag_list
    FROM merged
)
SELECT record_id, run_id, site_id, page_num, pos, collected_at, raw_name, cleaning_error, source,
       if(source = 'books', tidy_name, nullif(trim(trim(tidy_name, '"''“”‘’«»')), '')) AS name_or_title,
       tidy_category AS category,
       printf('%.2f', TRY_CAST(regexp_extract(replace(price_raw, ',', ''), '\d+(\.\d+)?') AS DOUBLE))::DOUBLE AS price,
       list_position(
           ['one', 'two', 'three', 'four', 'five'],
           regexp_extract(lower(rating_raw), '(?:^|[^a-z])(one|two|three|four|five)(?:$|[^a-z])', 1)
       ) AS rating,
       tidy_author AS author,
       nullif(array_to_string(list_sort(list_distinct([tag FOR tag IN tag_list IF tag <> ''])), ';'), '') AS tags,
       normal[1] AS source_url,
       strftime(make_timestamp(epoch_us(collected_at)), '%Y-%m-%dT%H:%M:%S+00:00') AS scraped_at,
       tidy_description AS description,
       tidy_availability AS availability,
       if(cleaning_error, NULL, normal[2]) AS author_url
FROM resolved
