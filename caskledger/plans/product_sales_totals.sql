-- Unrounded sales totals per product.
-- uses: valid_sales
SELECT brand, description, size,
    count(*) AS sales_lines,
    sum(sales_quantity)::BIGINT AS units_sold,
    sum(sales_dollars)::DECIMAL(22, 2) AS revenue,
    sum(excise_tax)::DECIMAL(22, 4) AS excise_tax,
    count(excise_tax) AS taxed_lines,
    sum(sales_price)::DECIMAL(22, 2) AS sales_price_sum,
    count(sales_price) AS sales_price_count,
    max(vendor_no) AS sales_vendor
FROM valid_sales
GROUP BY ALL
