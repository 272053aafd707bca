-- The ten brands with the highest profit, among those with enough volume.
-- uses: brand_pnl
SELECT * EXCLUDE (total_excise_tax)
FROM brand_pnl
WHERE total_qty_sold >= 200 AND gross_profit > 0
ORDER BY gross_profit DESC, brand
LIMIT 10
