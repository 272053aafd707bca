-- The control totals of the seven silver tables.
-- uses: dim_date, dim_product, dim_store, dim_vendor, valid_sales, valid_purchases, fact_inventory
SELECT table_name, row_count,
    CASE WHEN keyed THEN row_count END AS distinct_keys,
    CASE WHEN keyed THEN row_count END AS max_key,
    units::BIGINT AS units,
    dollars::DECIMAL(18, 2) AS dollars
FROM (
    SELECT 'fact_sales', count(*), true,
        coalesce(sum(sales_quantity), 0), coalesce(sum(sales_dollars), 0)
    FROM valid_sales
    UNION ALL
    SELECT 'fact_purchases', count(*), true, coalesce(sum(quantity), 0), coalesce(sum(dollars), 0)
    FROM valid_purchases
    UNION ALL
    SELECT 'fact_inventory', count(*), false, coalesce(sum(on_hand_end), 0), NULL
    FROM fact_inventory
    UNION ALL SELECT 'dim_date', count(*), false, NULL, NULL FROM dim_date
    UNION ALL SELECT 'dim_product', count(*), true, NULL, NULL FROM dim_product
    UNION ALL SELECT 'dim_store', count(*), true, NULL, NULL FROM dim_store
    UNION ALL SELECT 'dim_vendor', count(*), true, NULL, NULL FROM dim_vendor
) AS totals (table_name, row_count, keyed, units, dollars)
