-- The records of the loaded files, each as a map from column name to value.
-- uses: delivered_fields, delivered_values, ingest_bronze
SELECT delivery_id, feed, line_no, record
FROM delivered_fields
JOIN ingest_bronze USING (delivery_id, feed)
LEFT JOIN (
    SELECT delivery_id, feed, line_no, map_from_entries(list((column_name, value))) AS record
    FROM delivered_values
    JOIN ingest_bronze USING (delivery_id, feed)
    WHERE status = 'loaded'
    GROUP BY ALL
) USING (delivery_id, feed, line_no)
WHERE status = 'loaded' AND NOT is_header
