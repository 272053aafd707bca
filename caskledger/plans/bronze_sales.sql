-- The typed records of the loaded sales files.
-- uses: loaded_records
SELECT delivery_id, line_no,
    record['inventory_id'] AS inventory_id,
    record['store']::BIGINT AS store,
    record['brand']::BIGINT AS brand,
    record['description'] AS description,
    record['size'] AS size,
    record['sales_quantity']::INTEGER AS sales_quantity,
    record['sales_dollars']::DECIMAL(12, 2) AS sales_dollars,
    record['sales_price']::DECIMAL(12, 2) AS sales_price,
    record['sales_date']::DATE AS sales_date,
    record['volume']::INTEGER AS volume,
    record['classification']::INTEGER AS classification,
    record['excise_tax']::DECIMAL(12, 4) AS excise_tax,
    record['vendor_no']::BIGINT AS vendor_no,
    record['vendor_name'] AS vendor_name
FROM loaded_records
WHERE feed = 'retail_sales'
