-- Aged debts to vendors at each month end.
-- uses: dim_date
SELECT vendor_number, date_key AS month_end,
    count(*) AS open_invoices,
    sum(amount)::DECIMAL(18, 2) AS open_amount,
    sum(if(date_key - invoice_date <= 30, amount, 0))::DECIMAL(18, 2) AS days_0_30,
    sum(if(date_key - invoice_date BETWEEN 31 AND 60, amount, 0))::DECIMAL(18, 2) AS days_31_60,
    sum(if(date_key - invoice_date > 60, amount, 0))::DECIMAL(18, 2) AS days_over_60
FROM (SELECT *, coalesce(dollars, 0) + coalesce(freight, 0) AS amount FROM invoice_purchases)
JOIN dim_date ON invoice_date <= date_key AND coalesce(pay_date > date_key, true)
WHERE date_key = last_day(date_key)
GROUP BY ALL
