SELECT stars::INT AS rating, count(row_id) AS books
FROM range(1, 6) scale(stars) LEFT JOIN imported_records r ON r.rating = stars AND source = 'books'
GROUP BY stars
