-- The fact values that no dimension row carries.
-- uses: valid_sales, valid_purchases, dim_store, dim_product, dim_vendor, dim_date
SELECT fact_table, dimension, key_value,
    count(*) AS row_count, sum(dollars)::DECIMAL(18, 2) AS dollars
FROM (
    SELECT fact_table, dollars,
        unnest(['dim_store', 'dim_product', 'dim_vendor', 'dim_date']) AS dimension,
        unnest([store::VARCHAR, brand::VARCHAR, vendor::VARCHAR, day::VARCHAR]) AS key_value
    FROM (
        SELECT 'fact_sales', store, brand, vendor_no, sales_date, sales_dollars FROM valid_sales
        UNION ALL
        SELECT 'fact_purchases', store, brand, vendor_number, receiving_date, dollars
        FROM valid_purchases
    ) AS facts (fact_table, store, brand, vendor, day, dollars)
)
ANTI JOIN (
    SELECT 'dim_store' AS dimension, store_id::VARCHAR AS key_value FROM dim_store
    UNION SELECT 'dim_product', brand::VARCHAR FROM dim_product
    UNION SELECT 'dim_vendor', vendor_number::VARCHAR FROM dim_vendor
    UNION SELECT 'dim_date', date_key::VARCHAR FROM dim_date
) USING (dimension, key_value)
GROUP BY ALL
