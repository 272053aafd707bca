-- The typed records of the loaded price list files.
-- uses: loaded_records
SELECT delivery_id, line_no,
    record['brand']::BIGINT AS brand,
    record['description'] AS description,
    record['price']::DECIMAL(12, 2) AS price,
    record['size'] AS size,
    record['volume'] AS volume,
    record['classification']::INTEGER AS classification,
    record['purchase_price']::DECIMAL(12, 4) AS purchase_price,
    record['vendor_number']::BIGINT AS vendor_number,
    record['vendor_name'] AS vendor_name
FROM loaded_records
WHERE feed = 'purchase_prices'
