-- The drop list of brands now against that of the rows loaded by the third quarter's close.
-- uses: brand_pnl
WITH early_sales AS (
    SELECT brand, trim(description, ' ') AS description, size, sum(sales_quantity) AS units,
        sum(sales_dollars) - sum(excise_tax) AS net_revenue, max(vendor_no) AS sold_for
    FROM retail_sales
    WHERE load_date <= '2016-09-30' AND sales_quantity > 0 AND sales_dollars IS NOT NULL
    GROUP BY ALL
), early_purchases AS (
    SELECT brand, trim(description, ' ') AS description, size, sum(dollars) AS spend,
        max(vendor_number) AS bought_from
    FROM purchases
    WHERE load_date <= '2016-09-30' AND quantity > 0 AND dollars IS NOT NULL
    GROUP BY ALL
), early_vendors AS (
    SELECT DISTINCT vendor_number, trim(vendor_name, ' ')
    FROM purchases
    WHERE load_date <= '2016-09-30'
), early AS (
    SELECT brand, sum(round(net_revenue - coalesce(spend, 0), 2)) AS profit,
        profit < 0 AND sum(units) >= 200 AS listed
    FROM early_sales
    LEFT JOIN early_purchases USING (brand, description, size)
    LEFT JOIN early_vendors ON vendor_number = coalesce(bought_from, sold_for)
    GROUP BY brand
), late AS (
    SELECT brand, gross_profit AS profit, gross_profit < 0 AND total_qty_sold >= 200 AS listed
    FROM brand_pnl
)
SELECT late.brand,
    if(early.listed, if(late.listed, 'stayed', 'left'), 'entered') AS change,
    early.profit::DECIMAL(18, 2) AS profit_before,
    late.profit AS profit_after
FROM late
LEFT JOIN early ON early.brand IS NOT DISTINCT FROM late.brand
WHERE early.listed OR late.listed
