-- Each sold product with each reason to distrust its reported profit.
-- uses: product_pnl, product_sales_totals, product_purchase_totals
SELECT brand, description, size, issue, pnl_rows, revenue::DECIMAL(18, 2) AS total_revenue
FROM (
    SELECT brand, description, size, pnl_rows, revenue, unnest([
        if(brand IS NULL OR description IS NULL OR size IS NULL, 'null_key', NULL),
        if(units_bought IS NULL, 'no_purchases', NULL),
        if(excise_tax IS NULL, 'no_tax', NULL),
        if(excise_tax IS NOT NULL AND taxed_lines <> sales_lines, 'partial_tax', NULL),
        if(has_unknown, 'unknown_vendor', NULL),
        if(pnl_rows > 1, 'several_vendor_names', NULL)
    ]) AS issue
    FROM product_sales_totals
    LEFT JOIN product_purchase_totals USING (brand, description, size)
    JOIN (
        SELECT brand, description, size, count(*), bool_or(vendor_name = 'UNKNOWN')
        FROM product_pnl
        GROUP BY ALL
    ) AS reported (its_brand, its_description, its_size, pnl_rows, has_unknown)
        ON its_brand IS NOT DISTINCT FROM brand
        AND its_description IS NOT DISTINCT FROM description
        AND its_size IS NOT DISTINCT FROM size
)
WHERE issue IS NOT NULL
