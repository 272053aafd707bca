-- The closing stock of each drop candidate, at shelf price and at average cost.
-- uses: drop_products, product_purchase_totals
SELECT * EXCLUDE (cost, units_bought),
    (0.01 * sign(cost) * (
        ((abs(cost) * 200)::HUGEINT + units_bought) // (2 * units_bought)
    )::BIGINT)::DECIMAL(18, 2) AS stock_cost,
    (gross_profit + stock_cost)::DECIMAL(18, 2) AS profit_with_stock
FROM (
    SELECT brand, description, size, gross_profit,
        count(on_hand) AS shelves,
        coalesce(sum(on_hand), 0)::BIGINT AS closing_units,
        coalesce(sum(on_hand * price), 0)::DECIMAL(18, 2) AS shelf_value,
        closing_units * any_value(spend) AS cost,
        any_value(units_bought) AS units_bought
    FROM (SELECT DISTINCT brand, description, size, gross_profit FROM drop_products)
    LEFT JOIN product_purchase_totals USING (brand, description, size)
    LEFT JOIN (
        SELECT brand, trim(description, ' ') AS description, size, store, inventory_id,
            max(on_hand) AS on_hand, max(price) AS price
        FROM end_inventory
        WHERE on_hand > 0
        GROUP BY ALL
    ) USING (brand, description, size)
    GROUP BY brand, description, size, gross_profit
)
