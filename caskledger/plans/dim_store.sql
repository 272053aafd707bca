-- The distinct stores and cities of the opening count, numbered in sort order.
SELECT row_number() OVER (ORDER BY store_id NULLS FIRST, city NULLS FIRST)::INTEGER AS store_key, *
FROM (SELECT DISTINCT store AS store_id, trim(city, ' ') AS city FROM beg_inventory)
