-- Turnover and days of supply per store and brand.
-- uses: valid_sales
SELECT store, brand,
    coalesce(sum(opening), 0)::BIGINT AS opening_units,
    coalesce(sum(closing), 0)::BIGINT AS closing_units,
    sum(sold)::BIGINT AS units_sold,
    CASE WHEN opening_units + closing_units > 0
        THEN 2 * units_sold / (opening_units + closing_units)
    END AS turnover,
    366 * closing_units / nullif(units_sold, 0) AS days_of_supply
FROM (
    SELECT store, brand, max(on_hand), 0, 0 FROM beg_inventory GROUP BY store, brand, inventory_id
    UNION ALL
    SELECT store, brand, 0, max(on_hand), 0 FROM end_inventory GROUP BY store, brand, inventory_id
    UNION ALL
    SELECT store, brand, 0, 0, sales_quantity FROM valid_sales WHERE year(sales_date) = 2016
) AS units (store, brand, opening, closing, sold)
WHERE store IS NOT NULL AND brand IS NOT NULL
GROUP BY store, brand
