-- Profit and loss per product without the rows that were loaded in October.
-- uses: remaining_sales as retail_sales, remaining_purchases as purchases, product_pnl
SELECT * FROM product_pnl
