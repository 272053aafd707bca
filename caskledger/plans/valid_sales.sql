-- The sales lines that count.
SELECT * REPLACE (trim(description, ' ') AS description)
FROM retail_sales
WHERE sales_quantity > 0 AND sales_dollars IS NOT NULL
