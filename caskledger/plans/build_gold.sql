-- The control totals of the two gold tables and six views.
-- uses: product_pnl, brand_pnl, top_products_profit, top_products_margin, drop_products
-- uses: top_brands_profit, top_brands_margin, drop_brands
SELECT object_name,
    CASE WHEN object_name LIKE '%_pnl' THEN 'table' ELSE 'view' END AS kind,
    count(total_qty_sold) AS row_count,
    coalesce(sum(total_revenue), 0)::DECIMAL(18, 2) AS total_revenue,
    coalesce(sum(total_cogs), 0)::DECIMAL(18, 2) AS total_cogs,
    coalesce(sum(gross_profit), 0)::DECIMAL(18, 2) AS gross_profit,
    coalesce(sum(total_qty_sold), 0)::BIGINT AS total_qty_sold
FROM unnest([
    'product_pnl', 'brand_pnl', 'top_products_profit', 'top_products_margin',
    'top_brands_profit', 'top_brands_margin', 'drop_products', 'drop_brands'
]) AS objects (object_name)
LEFT JOIN (
    SELECT 'product_pnl' AS object_name, * FROM product_pnl
    UNION ALL BY NAME SELECT 'brand_pnl' AS object_name, * FROM brand_pnl
    UNION ALL BY NAME SELECT 'top_products_profit' AS object_name, * FROM top_products_profit
    UNION ALL BY NAME SELECT 'top_products_margin' AS object_name, * FROM top_products_margin
    UNION ALL BY NAME SELECT 'top_brands_profit' AS object_name, * FROM top_brands_profit
    UNION ALL BY NAME SELECT 'top_brands_margin' AS object_name, * FROM top_brands_margin
    UNION ALL BY NAME SELECT 'drop_products' AS object_name, * FROM drop_products
    UNION ALL BY NAME SELECT 'drop_brands' AS object_name, * FROM drop_brands
) USING (object_name)
GROUP BY object_name
