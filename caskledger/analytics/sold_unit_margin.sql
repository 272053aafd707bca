-- Product profit with only the units sold charged.
-- uses: product_sales_totals, product_purchase_totals
SELECT * EXCLUDE (cost),
    (0.01 * sign(cost) * (
        ((abs(cost) * 200)::HUGEINT + units_bought) // nullif(2 * units_bought, 0)
    )::BIGINT)::DECIMAL(18, 2) AS cost_of_sales,
    round(revenue - excise_tax - cost_of_sales, 2)::DECIMAL(18, 2) AS profit,
    coalesce(profit > 0, false) AND revenue - excise_tax - spend < 0 AS overstock_loss
FROM (
    SELECT brand, description, size, units_sold,
        revenue::DECIMAL(18, 2) AS revenue,
        coalesce(excise_tax, 0)::DECIMAL(18, 4) AS excise_tax,
        coalesce(units_bought, 0) AS units_bought,
        coalesce(bought.spend, 0)::DECIMAL(18, 2) AS spend,
        units_sold * bought.spend AS cost
    FROM product_sales_totals
    LEFT JOIN product_purchase_totals AS bought USING (brand, description, size)
)
