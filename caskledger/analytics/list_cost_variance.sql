-- What was paid against the price list.
-- uses: product_purchase_totals, list_costs
SELECT brand, description, size, units_bought AS units, spend::DECIMAL(18, 2) AS spend,
    list_cost, list_vendor, round(units * list_cost - spend, 2)::DECIMAL(18, 2) AS cost_change
FROM product_purchase_totals
LEFT JOIN list_costs USING (brand, description, size)
