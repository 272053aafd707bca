-- Each month as it stood when the third quarter was closed, and after all later arrivals.
-- uses: valid_sales
SELECT date_trunc('month', sales_date)::DATE AS sales_month,
    count(*) FILTER (load_date <= '2016-09-30') AS rows_before,
    coalesce(sum(sales_dollars) FILTER (load_date <= '2016-09-30'), 0)::DECIMAL(18, 2)
        AS revenue_before,
    count(*) AS rows_after,
    sum(sales_dollars)::DECIMAL(18, 2) AS revenue_after,
    CASE rows_before WHEN 0 THEN 'new' WHEN rows_after THEN 'unchanged' ELSE 'restated' END AS state
FROM valid_sales
GROUP BY sales_month
