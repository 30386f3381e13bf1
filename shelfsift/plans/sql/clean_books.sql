SELECT record_id, source, name_or_title, category, price, rating, author, tags,
       source_url, scraped_at, description, availability, author_url
FROM cleaned_rows
WHERE source = 'books'
