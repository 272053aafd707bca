-- The totals of each monthly partition of the sales fact.
-- uses: valid_sales
SELECT date_trunc('month', sales_date)::DATE AS sales_month,
    count(*) AS row_count,
    sum(sales_quantity)::BIGINT AS units,
    sum(sales_dollars)::DECIMAL(18, 2) AS revenue,
    coalesce(sum(excise_tax), 0)::DECIMAL(18, 4) AS excise_tax,
    min(sales_date) AS first_date,
    max(sales_date) AS last_date
FROM valid_sales
GROUP BY ALL
