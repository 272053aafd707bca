-- The typed records of the loaded opening and closing counts.
-- uses: loaded_records
SELECT delivery_id, feed, line_no,
    record['inventory_id'] AS inventory_id,
    record['store']::BIGINT AS store,
    record['city'] AS city,
    record['brand']::BIGINT AS brand,
    record['description'] AS description,
    record['size'] AS size,
    record['on_hand']::INTEGER AS on_hand,
    record['price']::DECIMAL(12, 2) AS price,
    coalesce(record['start_date'], record['end_date'])::DATE AS count_date
FROM loaded_records
WHERE feed IN ('beg_inventory', 'end_inventory')
