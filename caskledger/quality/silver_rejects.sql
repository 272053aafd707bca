-- The lines that silver drops, with the reason.
SELECT source,
    CASE
        WHEN dollars IS NULL THEN 'null_dollars'
        WHEN quantity IS NULL THEN 'null_quantity'
        WHEN quantity = 0 THEN 'zero_quantity'
        WHEN quantity < 0 THEN 'negative_quantity'
    END AS reason,
    * EXCLUDE (source)
FROM (
    SELECT 'purchases' AS source, inventory_id, store, brand, receiving_date AS event_date,
        quantity, dollars, load_date
    FROM purchases
    UNION ALL
    SELECT 'retail_sales', inventory_id, store, brand, sales_date,
        sales_quantity, sales_dollars, load_date
    FROM retail_sales
)
WHERE reason IS NOT NULL
