-- The runs of days without book stock, found by walking through every tracked day.
-- uses: stock_movements
WITH changes AS (
    SELECT inventory_id, day, sum(units) AS units
    FROM (
        SELECT inventory_id, day, units_in - units_out AS units FROM stock_movements
        UNION ALL
        SELECT inventory_id, DATE '2016-01-01', coalesce(max(on_hand), 0)
        FROM beg_inventory
        WHERE inventory_id IS NOT NULL
        GROUP BY inventory_id
    )
    GROUP BY ALL
),
days_out AS (
    SELECT inventory_id, day, sum(units) OVER (PARTITION BY inventory_id ORDER BY day) AS balance
    FROM (
        SELECT inventory_id, min(day) + unnest(range(DATE '2017-01-01' - min(day)))::INTEGER AS day
        FROM changes
        GROUP BY inventory_id
    )
    LEFT JOIN changes USING (inventory_id, day)
    QUALIFY balance <= 0
)
SELECT inventory_id, min(day) AS first_day, max(day) AS last_day, count(*)::INTEGER AS days,
    min(balance)::BIGINT AS lowest_balance
FROM (
    SELECT *, day - row_number() OVER (PARTITION BY inventory_id ORDER BY day)::INTEGER AS island
    FROM days_out
)
GROUP BY inventory_id, island
