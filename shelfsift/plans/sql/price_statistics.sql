WITH figures AS (
    SELECT count(*) AS books, count(finite) AS priced, min(finite) AS min_price, max(finite) AS max_price,
           favg(finite) AS mean_price, median(finite) AS median_price
    FROM (SELECT if(isfinite(price), price, NULL) AS finite FROM imported_records WHERE source = 'books')
)
SELECT books, priced, printf('%.2f', COLUMNS('_price$'))::DOUBLE FROM figures
