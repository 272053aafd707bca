-- Vendor numbers grouped by the transitive closure of shared names.
WITH RECURSIVE names AS (
    SELECT DISTINCT vendor_number,
        nullif(regexp_replace(lower(vendor_name), '[ ,.]', '', 'g'), '') AS name
    FROM (
        SELECT vendor_number, vendor_name FROM purchases
        UNION SELECT vendor_number, vendor_name FROM invoice_purchases
        UNION SELECT vendor_number, vendor_name FROM purchase_prices
        UNION SELECT vendor_no, vendor_name FROM retail_sales
    )
    WHERE vendor_number IS NOT NULL
),
reaches AS (
    SELECT vendor_number, vendor_number AS reached FROM names
    UNION
    SELECT reaches.vendor_number, there.vendor_number
    FROM reaches
    JOIN names AS here ON here.vendor_number = reaches.reached
    JOIN names AS there ON there.name = here.name
)
SELECT vendor_number,
    count(DISTINCT name) AS name_count,
    min(reached) AS group_id,
    count(DISTINCT reached) AS group_size
FROM reaches
JOIN names USING (vendor_number)
GROUP BY ALL
