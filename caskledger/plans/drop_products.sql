-- All loss-making products with enough volume, worst first.
-- uses: product_pnl
SELECT * EXCLUDE (total_excise_tax, avg_sales_price, avg_purchase_price)
FROM product_pnl
WHERE total_qty_sold >= 100 AND gross_profit < 0
ORDER BY gross_profit, brand, description, size, vendor_name
