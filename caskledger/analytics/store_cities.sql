-- The greatest spelling of each store's city.
SELECT store, max(trim(city, ' ')) AS city FROM beg_inventory GROUP BY store
