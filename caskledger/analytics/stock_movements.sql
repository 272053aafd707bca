-- The receipts and sales of the trading year.
-- uses: valid_sales, valid_purchases
SELECT *
FROM (
    SELECT inventory_id, receiving_date, quantity, 0 FROM valid_purchases
    UNION ALL SELECT inventory_id, sales_date, 0, sales_quantity FROM valid_sales
) AS lines (inventory_id, day, units_in, units_out)
WHERE inventory_id IS NOT NULL AND year(day) = 2016
