-- The versions of each product's unit cost, as islands of days with the same cost.
-- uses: valid_purchases
SELECT brand, description, size, row_number() OVER history::INTEGER AS version,
    unit_cost, valid_from, lead(valid_from) OVER history AS valid_to
FROM (
    SELECT brand, description, size, unit_cost, island, min(po_date) AS valid_from
    FROM (
        SELECT *,
            row_number() OVER (PARTITION BY brand, description, size ORDER BY po_date)
            - row_number() OVER (PARTITION BY brand, description, size, unit_cost ORDER BY po_date)
                AS island
        FROM (
            SELECT brand, description, size, po_date, max(purchase_price) AS unit_cost
            FROM valid_purchases
            GROUP BY ALL
        )
        WHERE COLUMNS(*) IS NOT NULL
    )
    GROUP BY ALL
)
WINDOW history AS (PARTITION BY brand, description, size ORDER BY valid_from)
