SELECT run_id, category, count(*) AS books, count(*) / sum(count(*)) OVER (PARTITION BY run_id) AS share,
       row_number() OVER (PARTITION BY run_id ORDER BY count(*) DESC, category)::INT AS rank,
       min(price) AS min_price, max(price) AS max_price, avg(price) AS mean_price, median(price) AS median_price,
       avg(rating) AS mean_rating
FROM final_rows
WHERE source = 'books'
GROUP BY run_id, category
