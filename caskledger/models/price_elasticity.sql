-- The least-squares line of log monthly units on log price, per product.
-- uses: valid_sales
SELECT brand, description, size, count(*)::INTEGER AS months,
    regr_slope(ln(units), ln(dollars / units)) AS elasticity,
    regr_intercept(ln(units), ln(dollars / units)) AS intercept
FROM (
    SELECT brand, description, size, date_trunc('month', sales_date) AS month,
        sum(sales_quantity)::BIGINT AS units, sum(sales_dollars) AS dollars
    FROM valid_sales
    WHERE sales_date IS NOT NULL
    GROUP BY ALL
    HAVING dollars > 0
)
GROUP BY ALL
HAVING months >= 6 AND max(dollars / units) / min(dollars / units) >= 1.01 - 1e-13
