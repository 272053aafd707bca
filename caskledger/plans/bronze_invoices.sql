-- The typed records of the loaded invoice files.
-- uses: loaded_records
SELECT delivery_id, line_no,
    record['vendor_number']::BIGINT AS vendor_number,
    record['vendor_name'] AS vendor_name,
    record['invoice_date']::DATE AS invoice_date,
    record['po_number']::BIGINT AS po_number,
    record['po_date']::DATE AS po_date,
    record['pay_date']::DATE AS pay_date,
    record['quantity']::INTEGER AS quantity,
    record['dollars']::DECIMAL(12, 2) AS dollars,
    record['freight']::DECIMAL(12, 2) AS freight,
    record['approval'] AS approval
FROM loaded_records
WHERE feed = 'invoice_purchases'
