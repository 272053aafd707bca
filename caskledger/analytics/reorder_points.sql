-- Safety stock and reorder point per inventory id, with every day of the year spelled out.
-- uses: valid_sales, valid_purchases
WITH daily AS (
    SELECT inventory_id, dayofyear(sales_date) AS day_no, sum(sales_quantity) AS units
    FROM valid_sales
    WHERE inventory_id IS NOT NULL AND year(sales_date) = 2016
    GROUP BY ALL
),
waits AS (
    SELECT inventory_id, receiving_date - po_date AS days
    FROM valid_purchases
    WHERE receiving_date >= po_date
)
SELECT inventory_id, daily_mean, daily_stddev,
    coalesce(own_days, usual_days) AS lead_days,
    1.645 * daily_stddev * sqrt(lead_days) AS safety_stock,
    daily_mean * lead_days + safety_stock AS reorder_point
FROM (
    SELECT inventory_id, (SELECT avg(days) FROM waits) AS usual_days,
        avg(coalesce(units, 0)) AS daily_mean, stddev_pop(coalesce(units, 0)) AS daily_stddev
    FROM (SELECT inventory_id, unnest(range(1, 367)) AS day_no FROM daily GROUP BY inventory_id)
    LEFT JOIN daily USING (inventory_id, day_no)
    GROUP BY inventory_id
)
LEFT JOIN (SELECT inventory_id, avg(days) AS own_days FROM waits GROUP BY ALL) USING (inventory_id)
