-- The outcome of each of the six files of every delivery.
-- uses: delivered_fields, sound_headers, bad_records
SELECT delivery_id, feed,
    CASE
        WHEN present IS NULL THEN 'missing'
        WHEN record_count IS NULL THEN 'empty'
        WHEN width IS NULL OR spoiled THEN 'failed'
        ELSE 'loaded'
    END AS status,
    coalesce(record_count, 0) AS records,
    CASE WHEN status = 'loaded' THEN record_count ELSE 0 END AS rows_loaded
FROM (
    SELECT delivery_id, unnest([
        'retail_sales', 'beg_inventory', 'end_inventory',
        'purchases', 'invoice_purchases', 'purchase_prices'
    ]) AS feed
    FROM (SELECT DISTINCT delivery_id FROM csv_lines)
)
LEFT JOIN (SELECT DISTINCT delivery_id, feed, true AS present FROM csv_lines)
    USING (delivery_id, feed)
LEFT JOIN (
    SELECT delivery_id, feed, count(*) AS record_count
    FROM delivered_fields
    WHERE NOT is_header
    GROUP BY ALL
) USING (delivery_id, feed)
LEFT JOIN sound_headers USING (delivery_id, feed)
LEFT JOIN (SELECT DISTINCT delivery_id, feed, true AS spoiled FROM bad_records)
    USING (delivery_id, feed)
