-- The sales fact without its key.
-- uses: valid_sales
SELECT inventory_id, store AS store_id, brand, description, size, sales_date, sales_quantity,
    sales_dollars, sales_price, excise_tax, volume, classification, vendor_no
FROM valid_sales
