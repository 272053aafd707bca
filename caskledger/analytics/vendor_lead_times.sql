-- Delivery speed per vendor.
-- uses: valid_purchases
SELECT vendor_number,
    count(*) AS line_count,
    count(*) - count(days) AS unusable_lines,
    count(DISTINCT po_number) AS order_count,
    avg(days) AS mean_days,
    list(days ORDER BY days NULLS LAST)[(count(days) + 1) // 2] AS median_days,
    list(days ORDER BY days NULLS LAST)[(9 * count(days) + 9) // 10] AS p90_days,
    max(days) AS max_days
FROM (
    SELECT *, if(receiving_date >= po_date, receiving_date - po_date, NULL)::INTEGER AS days
    FROM valid_purchases
)
GROUP BY vendor_number
