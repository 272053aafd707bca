-- The rows of the six reports under their titles.
-- uses: top_products_profit, top_products_margin, drop_products
-- uses: top_brands_profit, top_brands_margin, drop_brands
SELECT 'Top 10 Products by Profit' AS report, * FROM top_products_profit
UNION ALL BY NAME SELECT 'Top 10 Products by Margin' AS report, * FROM top_products_margin
UNION ALL BY NAME SELECT 'Top 10 Brands by Profit' AS report, * FROM top_brands_profit
UNION ALL BY NAME SELECT 'Top 10 Brands by Margin' AS report, * FROM top_brands_margin
UNION ALL BY NAME SELECT 'Drop Candidates (Products)' AS report, * FROM drop_products
UNION ALL BY NAME SELECT 'Drop Candidates (Brands)' AS report, * FROM drop_brands
