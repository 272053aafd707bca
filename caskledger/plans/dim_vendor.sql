-- The distinct vendor numbers and names of all purchase lines, numbered in sort order.
SELECT row_number() OVER (ORDER BY vendor_number NULLS FIRST, vendor_name NULLS FIRST)::INTEGER
    AS vendor_key, *
FROM (SELECT DISTINCT vendor_number, trim(vendor_name, ' ') AS vendor_name FROM purchases)
