-- The ten most profitable products of each store.
-- uses: valid_sales, valid_purchases
SELECT store,
    row_number() OVER (
        PARTITION BY store
        ORDER BY gross_profit DESC, brand NULLS LAST, description NULLS LAST, size NULLS LAST
    )::INTEGER AS position,
    * EXCLUDE (store)
FROM (
    SELECT store, brand, description, size,
        revenue::DECIMAL(18, 2) AS total_revenue,
        units::BIGINT AS total_qty_sold,
        round(revenue - coalesce(tax, 0) - coalesce(spend, 0), 2)::DECIMAL(18, 2) AS gross_profit
    FROM (
        SELECT store, brand, description, size,
            sum(sales_dollars) AS revenue, sum(sales_quantity) AS units, sum(excise_tax) AS tax
        FROM valid_sales
        GROUP BY ALL
    )
    LEFT JOIN (
        SELECT store, brand, description, size, sum(dollars) AS spend
        FROM valid_purchases
        GROUP BY ALL
    ) USING (store, brand, description, size)
)
WHERE store IS NOT NULL AND gross_profit > 0
QUALIFY position <= 10
