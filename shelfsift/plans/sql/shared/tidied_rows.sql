-- The delivered rows of both sources, with each text field's white space tidied.
WITH delivered AS (
    SELECT 'books' AS source, record_id, run_id, site_id, page_num, pos, collected_at, price_raw, rating_raw,
           title AS raw_name, source_url AS raw_page, category_raw AS raw_category,
           description_raw AS raw_description, availability_raw AS raw_availability
    FROM raw_books
    UNION ALL BY NAME
    SELECT 'quotes' AS source, record_id, run_id, site_id, page_num, pos, collected_at, tags_raw,
           quote_raw AS raw_name, source_url AS raw_page, author_raw AS raw_author, author_url AS raw_link
    FROM raw_quotes
)
SELECT *, nullif(trim(regexp_replace(COLUMNS('^raw_(.*)'), '[\pZ\t-\r\x1c-\x1f\x85]+', ' ', 'g')), '') AS 'tidy_\1'
FROM delivered
