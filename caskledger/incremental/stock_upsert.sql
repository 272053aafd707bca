-- The current stock after the closing count has been merged into the opening count.
SELECT inventory_id,
    CASE WHEN is_closing THEN coalesce(on_hand, 0) ELSE 0 END AS on_hand,
    price,
    counted_on,
    CASE
        WHEN NOT is_closing THEN 'zeroed'
        WHEN bool_and(is_closing) OVER (PARTITION BY inventory_id) THEN 'inserted'
        ELSE 'updated'
    END AS action
FROM (
    SELECT inventory_id, on_hand, price, start_date AS counted_on, false AS is_closing
    FROM beg_inventory
    UNION ALL SELECT inventory_id, on_hand, price, end_date, true FROM end_inventory
) AS counts
WHERE inventory_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY inventory_id
    ORDER BY is_closing DESC, counted_on DESC NULLS LAST, counts.on_hand DESC NULLS LAST,
        price DESC NULLS LAST
) = 1
