-- Each listed product's lowest cost and the smallest vendor number that offers it.
SELECT brand, description, size, purchase_price AS list_cost, vendor_number AS list_vendor
FROM (SELECT * REPLACE (trim(description, ' ') AS description) FROM purchase_prices)
WHERE purchase_price IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY brand, description, size ORDER BY purchase_price, vendor_number NULLS LAST
) = 1
