-- Book stock less the closing count.
-- uses: stock_movements
SELECT inventory_id,
    coalesce(opened.units, 0)::BIGINT AS opening,
    coalesce(moved.units_in, 0)::BIGINT AS received,
    coalesce(moved.units_out, 0)::BIGINT AS sold,
    coalesce(closed.units, 0)::BIGINT AS closing,
    opening + received - sold - closing AS shrink_units,
    (shrink_units * coalesce(closed.price, opened.price))::DECIMAL(18, 2) AS shrink_value
FROM (SELECT inventory_id, max(on_hand), max(price) FROM beg_inventory GROUP BY ALL)
    AS opened (inventory_id, units, price)
FULL JOIN (SELECT inventory_id, max(on_hand), max(price) FROM end_inventory GROUP BY ALL)
    AS closed (inventory_id, units, price) USING (inventory_id)
FULL JOIN (SELECT inventory_id, sum(units_in), sum(units_out) FROM stock_movements GROUP BY ALL)
    AS moved (inventory_id, units_in, units_out) USING (inventory_id)
WHERE inventory_id IS NOT NULL
