-- The purchase lines that count.
SELECT * REPLACE (trim(description, ' ') AS description)
FROM purchases
WHERE quantity > 0 AND dollars IS NOT NULL
