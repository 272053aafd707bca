-- The distinct listed products, numbered in sort order.
SELECT row_number() OVER (
        ORDER BY brand NULLS FIRST, description NULLS FIRST, size NULLS FIRST, volume NULLS FIRST,
            classification NULLS FIRST, vendor_number NULLS FIRST, vendor_name NULLS FIRST
    )::INTEGER AS product_key, *
FROM (
    SELECT DISTINCT * EXCLUDE (price, purchase_price)
        REPLACE (trim(vendor_name, ' ') AS vendor_name)
    FROM purchase_prices
)
