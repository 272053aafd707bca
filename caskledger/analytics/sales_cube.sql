-- Sales by city, quarter and classification with all subtotals.
-- uses: valid_sales, store_cities, dim_date
SELECT grouping(city, quarter, classification)::INTEGER AS rolled_up, city, quarter, classification,
    count(*) AS row_count,
    sum(sales_quantity)::BIGINT AS units,
    sum(sales_dollars)::DECIMAL(18, 2) AS revenue,
    count(DISTINCT brand) AS brands
FROM valid_sales
LEFT JOIN store_cities USING (store)
LEFT JOIN dim_date ON date_key = sales_date
GROUP BY CUBE (city, quarter, classification)
HAVING count(*) > 0
