-- Profit and loss per brand and month.
-- uses: valid_sales, valid_purchases
WITH months AS (
    SELECT brand, date_trunc('month', day)::DATE AS month,
        sum(sold)::DECIMAL(18, 2) AS revenue,
        sum(bought)::DECIMAL(18, 2) AS cogs,
        sum(tax)::DECIMAL(18, 4) AS excise_tax,
        round(sum(sold - bought - tax), 2)::DECIMAL(18, 2) AS gross_profit
    FROM (
        SELECT brand, sales_date, sales_dollars, 0, coalesce(excise_tax, 0) FROM valid_sales
        UNION ALL SELECT brand, receiving_date, 0, dollars, 0 FROM valid_purchases
    ) AS amounts (brand, day, sold, bought, tax)
    WHERE day IS NOT NULL
    GROUP BY ALL
)
SELECT this.*,
    sum(this.gross_profit) OVER (
        PARTITION BY this.brand, year(this.month) ORDER BY this.month
    )::DECIMAL(18, 2) AS ytd_profit,
    (this.revenue - coalesce(earlier.revenue, 0))::DECIMAL(18, 2) AS revenue_change
FROM months AS this
LEFT JOIN months AS earlier
    ON earlier.brand IS NOT DISTINCT FROM this.brand
    AND earlier.month + INTERVAL 1 MONTH = this.month
