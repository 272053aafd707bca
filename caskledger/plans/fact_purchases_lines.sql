-- The purchases fact without its key.
-- uses: valid_purchases
SELECT inventory_id, store AS store_id, brand, description, size, vendor_number, po_number,
    receiving_date, purchase_price, quantity, dollars, classification
FROM valid_purchases
