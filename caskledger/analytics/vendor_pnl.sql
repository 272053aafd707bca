-- Profit and loss per vendor, after freight.
-- uses: valid_sales, valid_purchases, dim_vendor
SELECT vendor_number,
    coalesce(name, 'UNKNOWN') AS vendor_name,
    revenue::DECIMAL(18, 2) AS total_revenue,
    cogs::DECIMAL(18, 2) AS total_cogs,
    tax::DECIMAL(18, 4) AS total_excise_tax,
    freight::DECIMAL(18, 2) AS total_freight,
    round(profit, 2)::DECIMAL(18, 2) AS net_profit,
    (0.01 * CASE WHEN cents <= 0 THEN 0
        ELSE sign(profit) * (((abs(profit) * 2000000)::HUGEINT + cents) // (2 * cents))
    END::BIGINT)::DECIMAL(18, 2) AS net_margin_pct
FROM (
    SELECT vendor_number, sum(sold) AS revenue, sum(bought) AS cogs, sum(excise) AS tax,
        sum(carried) AS freight, revenue - cogs - tax - freight AS profit,
        (revenue * 100)::HUGEINT AS cents
    FROM (
        SELECT vendor_no, sales_dollars, 0, coalesce(excise_tax, 0), 0 FROM valid_sales
        UNION ALL SELECT vendor_number, 0, dollars, 0, 0 FROM valid_purchases
        UNION ALL SELECT vendor_number, 0, 0, 0, coalesce(freight, 0) FROM invoice_purchases
    ) AS amounts (vendor_number, sold, bought, excise, carried)
    GROUP BY vendor_number
)
LEFT JOIN (SELECT vendor_number, max(vendor_name) AS name FROM dim_vendor GROUP BY ALL)
    USING (vendor_number)
