-- Every header field with the column that it maps to.
-- uses: delivered_fields, feed_columns
SELECT delivery_id, feed, position, raw_name, column_name, column_type IS NOT NULL AS known
FROM (
    SELECT *,
        regexp_replace(raw_name, '([A-Z])([A-Z][a-z])', '\1_\2', 'g') AS capitals_split,
        regexp_replace(capitals_split, '([a-z0-9])([A-Z])', '\1_\2', 'g') AS words_split,
        regexp_replace(words_split, '^[\s\v\pZ]+|[\s\v\pZ]+$', '', 'g') AS stripped,
        replace(lower(stripped), ' ', '_') AS column_name
    FROM (
        SELECT delivery_id, feed,
            generate_subscripts(coalesce(fields, [content]), 1)::INTEGER AS position,
            unnest(coalesce(fields, [content])) AS raw_name
        FROM delivered_fields
        WHERE is_header
    )
)
LEFT JOIN feed_columns USING (feed, column_name)
