-- The ten products with the highest margin, among those with enough volume.
-- uses: product_pnl
SELECT * EXCLUDE (total_excise_tax, avg_sales_price, avg_purchase_price)
FROM product_pnl
WHERE total_qty_sold >= 100 AND gross_margin_pct > 0
ORDER BY gross_margin_pct DESC, brand, description, size, vendor_name
LIMIT 10
