-- The date dimension with each day's sales.
-- uses: valid_sales, dim_date
SELECT dim_date.*,
    count(sales_date) AS row_count,
    coalesce(sum(sales_quantity), 0)::BIGINT AS units,
    coalesce(sum(sales_dollars), 0)::DECIMAL(18, 2) AS revenue
FROM dim_date
LEFT JOIN valid_sales ON sales_date = date_key
GROUP BY ALL
