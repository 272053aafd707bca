-- Monthly first-in, first-out cost, from the overlap of every month with every lot.
-- uses: valid_sales, valid_purchases
WITH months AS (
    SELECT inventory_id, month, units, greatest(coalesce(opening, 0), 0) AS in_stock,
        sum(units) OVER (PARTITION BY inventory_id ORDER BY month) AS sold_through
    FROM (
        SELECT inventory_id, date_trunc('month', sales_date)::DATE AS month,
            sum(sales_quantity) AS units
        FROM valid_sales
        WHERE inventory_id IS NOT NULL AND sales_date IS NOT NULL
        GROUP BY ALL
    )
    LEFT JOIN (SELECT inventory_id, max(on_hand) AS opening FROM beg_inventory GROUP BY ALL)
        USING (inventory_id)
),
lots AS (
    SELECT inventory_id, quantity, purchase_price,
        sum(quantity) OVER (
            PARTITION BY inventory_id ORDER BY receiving_date, purchase_price
            ROWS UNBOUNDED PRECEDING
        ) AS bought_through
    FROM valid_purchases
    WHERE receiving_date IS NOT NULL AND purchase_price IS NOT NULL
),
takings AS (
    SELECT *, CASE WHEN quantity IS NULL THEN 0 ELSE greatest(
        0,
        least(sold_through, in_stock + bought_through)
        - greatest(sold_through - units, in_stock + bought_through - quantity)
    ) END::BIGINT AS taken
    FROM months
    LEFT JOIN lots USING (inventory_id)
)
SELECT inventory_id, month,
    units::BIGINT AS units_sold,
    least(units, greatest(0, in_stock - (sold_through - units)))::BIGINT AS opening_units,
    sum(taken)::BIGINT AS purchased_units,
    units_sold - opening_units - purchased_units AS uncovered_units,
    coalesce(sum(taken * purchase_price), 0)::DECIMAL(38, 4) AS fifo_cost
FROM takings
GROUP BY inventory_id, month, units, in_stock, sold_through
