-- Each opening count beside each closing count of its id.
SELECT inventory_id, store AS store_id, trim(city, ' ') AS city, brand,
    trim(description, ' ') AS description, size, on_hand AS on_hand_beg,
    coalesce(closing, 0) AS on_hand_end, price, start_date, end_date
FROM beg_inventory
LEFT JOIN (SELECT inventory_id, on_hand AS closing, end_date FROM end_inventory)
    USING (inventory_id)
