-- Each brand's change in quarterly revenue, by cause.
-- uses: valid_sales
WITH quarters AS (
    SELECT brand, (brand, description, size)::VARCHAR AS product,
        date_trunc('quarter', sales_date)::DATE AS first_day,
        sum(sales_quantity) AS units, sum(sales_dollars) AS dollars
    FROM valid_sales
    WHERE sales_date IS NOT NULL
    GROUP BY ALL
),
pairs AS (
    SELECT coalesce(this.brand, earlier.brand) AS brand,
        coalesce(this.first_day, earlier.first_day + INTERVAL 3 MONTH)::DATE AS quarter_start,
        this.dollars AS this_dollars,
        earlier.dollars AS prior_dollars,
        (this.units - earlier.units) * (earlier.dollars * 100)::HUGEINT AS scaled,
        (sign(scaled) * ((2 * abs(scaled) + earlier.units) // (2 * earlier.units)))::BIGINT * 0.01
            AS volume
    FROM quarters AS this
    FULL JOIN quarters AS earlier
        ON earlier.product = this.product AND earlier.first_day + INTERVAL 3 MONTH = this.first_day
)
SELECT brand, quarter_start,
    coalesce(sum(prior_dollars), 0)::DECIMAL(18, 2) AS prior_revenue,
    coalesce(sum(this_dollars), 0)::DECIMAL(18, 2) AS revenue,
    coalesce(sum(volume), 0)::DECIMAL(18, 2) AS volume_effect,
    coalesce(sum(this_dollars - prior_dollars - volume), 0)::DECIMAL(18, 2) AS price_effect,
    sum(if(prior_dollars IS NULL, this_dollars, 0))::DECIMAL(18, 2) AS new_revenue,
    sum(if(this_dollars IS NULL, prior_dollars, 0))::DECIMAL(18, 2) AS lost_revenue
FROM pairs
GROUP BY ALL
