-- Every field that is no null token, with its value as canonical text, or null if it has none.
-- uses: delivered_fields, normalize_headers, feed_columns
SELECT delivery_id, feed, line_no, position, column_name,
    CASE column_type
        WHEN 'VARCHAR' THEN field
        WHEN 'BIGINT' THEN try_cast(try_cast(number AS DECIMAL(38, 0)) AS BIGINT)::VARCHAR
        WHEN 'INTEGER' THEN try_cast(try_cast(number AS DECIMAL(38, 0)) AS INTEGER)::VARCHAR
        WHEN 'DECIMAL(12,2)' THEN try_cast(number AS DECIMAL(12, 2))::VARCHAR
        WHEN 'DECIMAL(12,4)' THEN try_cast(number AS DECIMAL(12, 4))::VARCHAR
        WHEN 'DATE' THEN try_strptime(day, ['%Y-%m-%d', '%m/%d/%Y'])::DATE::VARCHAR
    END AS value
FROM (
    SELECT *,
        regexp_extract(field, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS number,
        regexp_extract(field, '^ *(\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}) *$', 1) AS day
    FROM (
        SELECT delivery_id, feed, line_no,
            generate_subscripts(fields, 1) AS position, unnest(fields) AS field
        FROM delivered_fields
        WHERE NOT is_header
    )
)
JOIN normalize_headers USING (delivery_id, feed, position)
JOIN feed_columns USING (feed, column_name)
WHERE field NOT IN (
    '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
    '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
)
