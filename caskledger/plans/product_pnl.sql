-- Profit and loss per product. Quotients are taken in whole numbers, as (2n + d) // 2d is n / d
-- rounded half up.
-- uses: product_sales_totals, product_purchase_totals, dim_vendor
SELECT brand, description, size,
    coalesce(vendor_name, 'UNKNOWN') AS vendor_name,
    revenue::DECIMAL(18, 2) AS total_revenue,
    cogs::DECIMAL(18, 2) AS total_cogs,
    excise_tax::DECIMAL(18, 4) AS total_excise_tax,
    round(profit, 2)::DECIMAL(18, 2) AS gross_profit,
    (margin_hundredths::BIGINT * 0.01)::DECIMAL(18, 2) AS gross_margin_pct,
    units_sold AS total_qty_sold,
    (sales_price_cents::BIGINT * 0.01)::DECIMAL(18, 2) AS avg_sales_price,
    (coalesce(purchase_price_cents, 0)::BIGINT * 0.01)::DECIMAL(18, 2) AS avg_purchase_price
FROM (
    SELECT *,
        coalesce(purchase_vendor, sales_vendor) AS vendor_number,
        coalesce(spend, 0) AS cogs,
        revenue - cogs - excise_tax AS profit,
        (revenue * 100)::HUGEINT AS cents,
        CASE WHEN cents <= 0 THEN 0
            ELSE sign(profit) * (((abs(profit) * 2000000)::HUGEINT + cents) // (2 * cents))
        END AS margin_hundredths,
        sign(sales_price_sum) * (
            ((abs(sales_price_sum) * 200)::HUGEINT + sales_price_count)
            // nullif(2 * sales_price_count, 0)
        ) AS sales_price_cents,
        sign(purchase_price_sum) * (
            ((abs(purchase_price_sum) * 20000)::HUGEINT + 100 * purchase_price_count)
            // nullif(200 * purchase_price_count, 0)
        ) AS purchase_price_cents
    FROM product_sales_totals
    LEFT JOIN product_purchase_totals USING (brand, description, size)
)
LEFT JOIN dim_vendor USING (vendor_number)
