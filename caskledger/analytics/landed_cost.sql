-- Received goods with their share of the order's freight, by largest remainder.
-- uses: valid_purchases
WITH shares AS (
    SELECT vendor_number, po_number, inventory_id, quantity, dollars,
        coalesce(freight * 100, 0)::HUGEINT AS freight_cents,
        (sum(dollars) OVER (PARTITION BY vendor_number, po_number) * 100)::HUGEINT AS order_cents,
        freight_cents * (dollars * 100)::HUGEINT AS claim,
        (claim % order_cents + order_cents) % order_cents AS lost,
        (claim - lost) // order_cents AS floor_cents
    FROM (
        SELECT vendor_number, po_number, inventory_id,
            sum(quantity)::BIGINT AS quantity, sum(dollars) AS dollars
        FROM valid_purchases
        WHERE dollars > 0 AND vendor_number IS NOT NULL AND po_number IS NOT NULL
        GROUP BY ALL
    )
    LEFT JOIN (
        SELECT vendor_number, po_number, sum(freight) AS freight FROM invoice_purchases GROUP BY ALL
    ) USING (vendor_number, po_number)
)
SELECT vendor_number, po_number, inventory_id, quantity,
    dollars::DECIMAL(18, 2) AS dollars,
    ((floor_cents + if(place <= spare_cents, 1, 0))::BIGINT * 0.01)::DECIMAL(18, 2) AS freight,
    (dollars + freight)::DECIMAL(18, 2) AS landed_dollars
FROM (
    SELECT *,
        freight_cents - sum(floor_cents) OVER whole_order AS spare_cents,
        row_number() OVER (whole_order ORDER BY lost DESC, inventory_id NULLS LAST) AS place
    FROM shares
    WINDOW whole_order AS (PARTITION BY vendor_number, po_number)
)
