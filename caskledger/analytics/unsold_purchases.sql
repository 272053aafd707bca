-- Products bought but never sold.
-- uses: valid_sales, product_purchase_totals
SELECT brand, description, size,
    spend::DECIMAL(18, 2) AS total_cogs,
    units_bought AS total_qty_purchased,
    (0.01 * sign(purchase_price_sum) * (
        ((abs(purchase_price_sum) * 20000)::HUGEINT + 100 * purchase_price_count)
        // nullif(200 * purchase_price_count, 0)
    )::BIGINT)::DECIMAL(18, 2) AS avg_purchase_price,
    purchase_vendor AS vendor_number,
    last_received
FROM product_purchase_totals
ANTI JOIN valid_sales USING (brand, description, size)
