-- The ten brands with the highest margin, among those with enough volume.
-- uses: brand_pnl
SELECT * EXCLUDE (total_excise_tax)
FROM brand_pnl
WHERE total_qty_sold >= 200 AND gross_margin_pct > 0
ORDER BY gross_margin_pct DESC, brand
LIMIT 10
