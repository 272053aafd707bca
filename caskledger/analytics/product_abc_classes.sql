-- All products ranked by revenue and classed by cumulative share.
-- uses: product_sales_totals
SELECT brand, description, size, revenue::DECIMAL(18, 2) AS revenue, revenue_rank,
    above::DECIMAL(18, 2) AS revenue_above,
    CASE WHEN above < 0.8 * overall THEN 'A' WHEN above < 0.95 * overall THEN 'B' ELSE 'C' END
        AS abc_class
FROM (
    SELECT *,
        rank() OVER (ORDER BY revenue DESC) AS revenue_rank,
        sum(revenue) OVER () AS overall,
        overall - sum(revenue) OVER (ORDER BY revenue) AS above
    FROM product_sales_totals
    WHERE revenue > 0
)
