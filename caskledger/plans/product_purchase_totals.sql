-- Unrounded purchase totals per product.
-- uses: valid_purchases
SELECT brand, description, size,
    sum(quantity)::BIGINT AS units_bought,
    sum(dollars)::DECIMAL(22, 2) AS spend,
    sum(purchase_price)::DECIMAL(22, 4) AS purchase_price_sum,
    count(purchase_price) AS purchase_price_count,
    max(vendor_number) AS purchase_vendor,
    max(receiving_date) AS last_received
FROM valid_purchases
GROUP BY ALL
