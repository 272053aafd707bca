-- Profit and loss per store.
-- uses: valid_sales, valid_purchases, store_cities
SELECT store, city,
    revenue::DECIMAL(18, 2) AS total_revenue,
    cogs::DECIMAL(18, 2) AS total_cogs,
    tax::DECIMAL(18, 4) AS total_excise_tax,
    round(profit, 2)::DECIMAL(18, 2) AS gross_profit,
    (0.01 * CASE WHEN cents <= 0 THEN 0
        ELSE sign(profit) * (((abs(profit) * 2000000)::HUGEINT + cents) // (2 * cents))
    END::BIGINT)::DECIMAL(18, 2) AS gross_margin_pct,
    units::BIGINT AS total_qty_sold
FROM (
    SELECT coalesce(sold.store, bought.store) AS store,
        coalesce(sold.dollars, 0) AS revenue,
        coalesce(bought.dollars, 0) AS cogs,
        coalesce(excise, 0) AS tax,
        coalesce(quantity, 0) AS units,
        revenue - cogs - tax AS profit,
        (revenue * 100)::HUGEINT AS cents
    FROM (
        SELECT store, sum(sales_dollars), sum(excise_tax), sum(sales_quantity)
        FROM valid_sales
        GROUP BY ALL
    ) AS sold (store, dollars, excise, quantity)
    FULL JOIN (SELECT store, sum(dollars) AS dollars FROM valid_purchases GROUP BY ALL) AS bought
        ON sold.store IS NOT DISTINCT FROM bought.store
)
LEFT JOIN store_cities USING (store)
