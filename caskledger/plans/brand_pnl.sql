-- Profit and loss per brand, from the rounded product figures.
-- uses: product_pnl
SELECT brand, vendor_name,
    revenue::DECIMAL(18, 2) AS total_revenue,
    cogs::DECIMAL(18, 2) AS total_cogs,
    tax::DECIMAL(18, 4) AS total_excise_tax,
    profit::DECIMAL(18, 2) AS gross_profit,
    (0.01 * CASE WHEN cents <= 0 THEN 0
        ELSE sign(profit) * (((abs(profit) * 2000000)::HUGEINT + cents) // (2 * cents))
    END::BIGINT)::DECIMAL(18, 2) AS gross_margin_pct,
    units::BIGINT AS total_qty_sold,
    distinct_skus
FROM (
    SELECT brand, max(vendor_name), sum(total_revenue), (sum(total_revenue) * 100)::HUGEINT,
        sum(total_cogs), sum(total_excise_tax), sum(gross_profit), sum(total_qty_sold),
        count(DISTINCT description)
    FROM product_pnl
    GROUP BY ALL
) AS brands (brand, vendor_name, revenue, cents, cogs, tax, profit, units, distinct_skus)
