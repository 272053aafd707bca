-- A gapless daily revenue series per store.
-- uses: valid_sales
WITH daily AS (
    SELECT store, sales_date AS date_key, sum(sales_dollars) AS dollars
    FROM valid_sales
    WHERE store IS NOT NULL AND year(sales_date) = 2016
    GROUP BY ALL
)
SELECT store, date_key,
    coalesce(dollars, 0)::DECIMAL(18, 2) AS revenue,
    sum(revenue) OVER (series ROWS 6 PRECEDING)::DECIMAL(18, 2) AS revenue_7d,
    sum(revenue) OVER (series ROWS 27 PRECEDING)::DECIMAL(18, 2) AS revenue_28d,
    sum(revenue) OVER series::DECIMAL(18, 2) AS revenue_ytd,
    (revenue - lag(revenue, 7) OVER series)::DECIMAL(18, 2) AS week_change
FROM (
    SELECT store, DATE '2016-01-01' + unnest(range(366))::INTEGER AS date_key
    FROM daily
    GROUP BY store
)
LEFT JOIN daily USING (store, date_key)
WINDOW series AS (PARTITION BY store ORDER BY date_key)
