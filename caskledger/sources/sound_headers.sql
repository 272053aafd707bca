-- The files whose header names are all known and distinct.
-- uses: normalize_headers
SELECT delivery_id, feed, count(*) AS width
FROM normalize_headers
GROUP BY delivery_id, feed
HAVING bool_and(known) AND count(DISTINCT column_name) = count(*)
