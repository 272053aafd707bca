-- Monthly excise tax and litres per store and classification.
-- uses: valid_sales
SELECT store, date_trunc('month', sales_date)::DATE AS month, classification,
    coalesce(sum(line_litres), 0)::DECIMAL(38, 4) AS litres,
    coalesce(sum(tax), 0)::DECIMAL(18, 4) AS excise_tax,
    count(*) - count(tax) AS untaxed_rows,
    coalesce(sum(line_litres) FILTER (tax IS NULL), 0)::DECIMAL(38, 4) AS untaxed_litres,
    count(*) - count(volume) AS unmeasured_rows
FROM (
    SELECT * RENAME (excise_tax AS tax), sales_quantity::BIGINT * volume * 0.001 AS line_litres
    FROM valid_sales
)
GROUP BY ALL
