-- Invoices against received lines, order by order.
SELECT vendor_number, po_number,
    coalesce(lines.entries, 0) AS line_count,
    coalesce(lines.quantity, 0)::BIGINT AS line_quantity,
    coalesce(lines.dollars, 0)::DECIMAL(18, 2) AS line_dollars,
    coalesce(bills.entries, 0) AS invoice_count,
    coalesce(bills.quantity, 0)::BIGINT AS invoice_quantity,
    coalesce(bills.dollars, 0)::DECIMAL(18, 2) AS invoice_dollars,
    (invoice_dollars - line_dollars)::DECIMAL(18, 2) AS difference,
    CASE
        WHEN bills.entries IS NULL THEN 'no_invoice'
        WHEN lines.entries IS NULL THEN 'no_lines'
        WHEN line_quantity <> invoice_quantity THEN 'quantity_differs'
        WHEN abs(difference) >= 0.01 THEN 'dollars_differ'
        ELSE 'matched'
    END AS status
FROM (
    SELECT vendor_number, po_number, count(*), sum(quantity), sum(dollars)
    FROM purchases
    GROUP BY ALL
) AS lines (vendor_number, po_number, entries, quantity, dollars)
FULL JOIN (
    SELECT vendor_number, po_number, count(*), sum(quantity), sum(dollars)
    FROM invoice_purchases
    GROUP BY ALL
) AS bills (vendor_number, po_number, entries, quantity, dollars) USING (vendor_number, po_number)
WHERE vendor_number IS NOT NULL AND po_number IS NOT NULL
