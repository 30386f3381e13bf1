WITH checked AS (
    SELECT row_id, '[^\pZ\t-\r\x1c-\x1f\x85]' AS visible,
           source IS DISTINCT FROM 'books' AS no_book, source IS DISTINCT FROM 'quotes' AS no_quote,
           list_filter([
               if(source IN ('books', 'quotes'), NULL, 'invalid_source'),
               if(regexp_matches(name_or_title, visible), NULL, 'missing_name_or_title'),
               if(regexp_matches(source_url, '^https?://'), NULL, 'invalid_source_url'),
               if(scraped_at <> '', NULL, 'invalid_scraped_at'),
               if(no_book OR price >= 0, NULL, 'invalid_price'),
               if(no_book OR rating BETWEEN 1 AND 5, NULL, 'invalid_rating'),
               if(no_book OR regexp_matches(category, visible), NULL, 'missing_category'),
               if(no_quote OR regexp_matches(author, visible), NULL, 'missing_author'),
               if(no_quote OR coalesce(regexp_matches(author_url, '^https?://'), true), NULL, 'invalid_author_url')
           ], lambda code: code IS NOT NULL) AS reasons
    FROM imported_records
)
SELECT row_id, len(reasons) = 0 AS valid, reasons FROM checked
