-- Every sale with the latest cost of its product.
-- uses: valid_sales, valid_purchases
SELECT store, sale.brand, sale.description, sale.size, sales_date, sales_quantity, sales_dollars,
    cost_date, unit_cost,
    (sales_dollars - coalesce(excise_tax, 0) - sales_quantity * unit_cost::DECIMAL(24, 4))
        ::DECIMAL(38, 4) AS margin
FROM valid_sales AS sale
ASOF LEFT JOIN (
    SELECT brand, description, size, receiving_date AS cost_date, max(purchase_price) AS unit_cost
    FROM valid_purchases
    WHERE purchase_price IS NOT NULL
    GROUP BY ALL
) AS costs
    ON costs.brand = sale.brand AND costs.description = sale.description AND costs.size = sale.size
    AND cost_date <= sales_date
