SELECT source, record_id, source_url, author_url, cleaning_error FROM cleaned_rows
