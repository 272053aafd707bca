-- The perpetual moving average, posted one day after another.
-- uses: valid_sales, valid_purchases
WITH RECURSIVE days AS (
    SELECT inventory_id, row_number() OVER (PARTITION BY inventory_id ORDER BY day) AS day_no,
        sum(units_in)::BIGINT AS received, sum(dollars)::DOUBLE AS paid,
        sum(units_out)::BIGINT AS sold
    FROM (
        SELECT inventory_id, receiving_date, quantity, dollars, 0 FROM valid_purchases
        UNION ALL SELECT inventory_id, sales_date, 0, 0, sales_quantity FROM valid_sales
    ) AS lines (inventory_id, day, units_in, dollars, units_out)
    WHERE inventory_id IS NOT NULL AND day IS NOT NULL
    GROUP BY inventory_id, day
),
books (inventory_id, posted, stock, cost, charged, uncovered) AS (
    SELECT inventory_id, 0::BIGINT, 0::BIGINT, NULL::DOUBLE, 0::DOUBLE, 0::BIGINT
    FROM days
    WHERE day_no = 1
    UNION ALL
    SELECT inventory_id, day_no, stock + received - taken, new_cost,
        charged + if(taken = 0, 0, taken * new_cost), uncovered + sold - taken
    FROM (
        SELECT books.*, day_no, received, sold, least(stock + received, sold) AS taken,
            if(received = 0, cost, (stock * coalesce(cost, 0) + paid) / (stock + received))
                AS new_cost
        FROM books
        JOIN days ON days.inventory_id = books.inventory_id AND day_no = posted + 1
    )
)
SELECT inventory_id, stock AS closing_units, cost AS unit_cost, charged AS cost_of_sales,
    uncovered AS uncovered_units
FROM books
QUALIFY posted = max(posted) OVER (PARTITION BY inventory_id)
