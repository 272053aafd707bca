-- The brands with at least 1% of a store's sales lines.
-- uses: valid_sales
SELECT store, brand,
    sum(count(*)) OVER (PARTITION BY store)::BIGINT AS store_rows, count(*) AS estimated_rows
FROM valid_sales
WHERE store IS NOT NULL AND brand IS NOT NULL
GROUP BY store, brand
QUALIFY 100 * estimated_rows >= store_rows
