-- The typed records of the loaded purchase files.
-- uses: loaded_records
SELECT delivery_id, line_no,
    record['inventory_id'] AS inventory_id,
    record['store']::BIGINT AS store,
    record['brand']::BIGINT AS brand,
    record['description'] AS description,
    record['size'] AS size,
    record['vendor_number']::BIGINT AS vendor_number,
    record['vendor_name'] AS vendor_name,
    record['po_number']::BIGINT AS po_number,
    record['po_date']::DATE AS po_date,
    record['receiving_date']::DATE AS receiving_date,
    record['invoice_date']::DATE AS invoice_date,
    record['pay_date']::DATE AS pay_date,
    record['purchase_price']::DECIMAL(12, 4) AS purchase_price,
    record['quantity']::INTEGER AS quantity,
    record['dollars']::DECIMAL(12, 2) AS dollars,
    record['classification']::INTEGER AS classification
FROM loaded_records
WHERE feed = 'purchases'
