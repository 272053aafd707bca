-- The records that make a load fail, with the first reason.
-- uses: delivered_fields, delivered_values, sound_headers
SELECT delivery_id, feed, line_no, line_text,
    CASE
        WHEN fields IS NULL THEN 'quoting'
        WHEN len(fields) > width THEN 'too_many_fields'
        WHEN leftmost IS NOT NULL THEN 'bad_value'
    END AS reason,
    CASE WHEN reason = 'bad_value' THEN leftmost END AS column_name
FROM delivered_fields
JOIN sound_headers USING (delivery_id, feed)
LEFT JOIN (
    SELECT delivery_id, feed, line_no, arg_min(column_name, position) AS leftmost
    FROM delivered_values
    WHERE value IS NULL
    GROUP BY ALL
) USING (delivery_id, feed, line_no)
WHERE NOT is_header AND reason IS NOT NULL
