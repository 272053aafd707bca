-- Every vendor with the first source that offers it, numbered by source and then in sort order.
SELECT row_number() OVER (
        ORDER BY min(turn), vendor_number NULLS FIRST, vendor_name NULLS FIRST
    )::INTEGER AS vendor_key,
    vendor_number, vendor_name, arg_min(source, turn) AS first_source
FROM (
    SELECT 1, 'purchases', vendor_number, trim(vendor_name, ' ') FROM purchases
    UNION SELECT 2, 'invoice_purchases', vendor_number, trim(vendor_name, ' ')
    FROM invoice_purchases
    UNION SELECT 3, 'purchase_prices', vendor_number, trim(vendor_name, ' ') FROM purchase_prices
    UNION SELECT 4, 'retail_sales', vendor_no, trim(vendor_name, ' ') FROM retail_sales
) AS offers (turn, source, vendor_number, vendor_name)
GROUP BY vendor_number, vendor_name
