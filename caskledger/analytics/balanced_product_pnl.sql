-- Profit and loss per product in which every valid line counts exactly once.
-- uses: product_sales_totals as sold, product_purchase_totals as bought
SELECT coalesce(sold.brand, bought.brand) AS brand,
    coalesce(sold.description, bought.description) AS description,
    coalesce(sold.size, bought.size) AS size,
    coalesce(revenue, 0)::DECIMAL(18, 2) AS total_revenue,
    coalesce(spend, 0)::DECIMAL(18, 2) AS total_cogs,
    coalesce(excise_tax, 0)::DECIMAL(18, 4) AS total_excise_tax,
    coalesce(units_sold, 0) AS total_qty_sold,
    coalesce(purchase_vendor, sales_vendor) AS vendor_number,
    round(total_revenue - total_cogs - total_excise_tax, 2)::DECIMAL(18, 2) AS gross_profit
FROM sold
FULL JOIN bought
    ON sold.brand IS NOT DISTINCT FROM bought.brand
    AND sold.description IS NOT DISTINCT FROM bought.description
    AND sold.size IS NOT DISTINCT FROM bought.size
