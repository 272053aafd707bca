-- The columns of the six feeds with their types.
SELECT feed, column_name, column_type
FROM (
    SELECT 'retail_sales' AS feed, * FROM (DESCRIBE retail_sales)
    UNION ALL SELECT 'beg_inventory', * FROM (DESCRIBE beg_inventory)
    UNION ALL SELECT 'end_inventory', * FROM (DESCRIBE end_inventory)
    UNION ALL SELECT 'purchases', * FROM (DESCRIBE purchases)
    UNION ALL SELECT 'invoice_purchases', * FROM (DESCRIBE invoice_purchases)
    UNION ALL SELECT 'purchase_prices', * FROM (DESCRIBE purchase_prices)
)
WHERE column_name <> 'load_date'
