SELECT * EXCLUDE (began) FROM request_rows
