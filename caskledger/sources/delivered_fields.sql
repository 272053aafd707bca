-- Every non-blank delivered line with its unquoted fields, which are null if its quoting is broken.
SELECT delivery_id, feed, line_no, line_text, is_header, content,
    CASE WHEN regexp_full_match(content || ',', '(?:(?:"(?:[^"]|"")*"|[^",][^,]*|),)*') THEN [
        CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(content || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1)
    ] END AS fields
FROM (
    SELECT *,
        line_no = min(line_no) OVER (PARTITION BY delivery_id, feed) AS is_header,
        CASE WHEN is_header THEN regexp_replace(line_text, '^\x{FEFF}', '') ELSE line_text END
            AS content
    FROM csv_lines
    WHERE trim(line_text, ' ') <> ''
)
