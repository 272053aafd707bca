-- Each brand's revenue and cost from bronze to gold, with every step computed on its own.
-- uses: product_pnl, brand_pnl, unsold_purchases
SELECT measure, lines.brand,
    bronze_total::DECIMAL(18, 2) AS bronze_total,
    filtered_out::DECIMAL(18, 2) AS filtered_out,
    silver_total::DECIMAL(18, 2) AS silver_total,
    coalesce(if(measure = 'cogs', unsold.cogs, 0), 0)::DECIMAL(18, 2) AS left_out,
    coalesce(if(measure = 'cogs', again.cogs, again.revenue), 0)::DECIMAL(18, 2) AS counted_again,
    coalesce(if(measure = 'cogs', total_cogs, total_revenue), 0)::DECIMAL(18, 2) AS gold_total
FROM (
    SELECT measure, brand,
        coalesce(sum(dollars), 0) AS bronze_total,
        coalesce(sum(dollars) FILTER (quantity IS NULL OR quantity <= 0), 0) AS filtered_out,
        coalesce(sum(dollars) FILTER (quantity > 0), 0) AS silver_total
    FROM (
        SELECT 'cogs' AS measure, brand, quantity, dollars FROM purchases
        UNION ALL SELECT 'revenue', brand, sales_quantity, sales_dollars FROM retail_sales
    )
    GROUP BY ALL
) AS lines
LEFT JOIN (SELECT brand, sum(total_cogs) AS cogs FROM unsold_purchases GROUP BY ALL) AS unsold
    ON unsold.brand IS NOT DISTINCT FROM lines.brand
LEFT JOIN (
    SELECT brand, sum(total_revenue) AS revenue, sum(total_cogs) AS cogs
    FROM (FROM product_pnl QUALIFY row_number() OVER (PARTITION BY brand, description, size) > 1)
    GROUP BY ALL
) AS again ON again.brand IS NOT DISTINCT FROM lines.brand
LEFT JOIN brand_pnl ON brand_pnl.brand IS NOT DISTINCT FROM lines.brand
