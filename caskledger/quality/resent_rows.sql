-- Per feed and load, the rows that are new, copies within the load, or sent again.
SELECT source, load_date,
    count(*) AS row_count,
    count(*) FILTER (copy_no = 1) AS new_rows,
    count(*) FILTER (copy_no > 1 AND load_no = 1) AS same_load_copies,
    count(*) FILTER (load_no > 1) AS resent_rows,
    coalesce(sum(dollars) FILTER (load_no > 1), 0)::DECIMAL(18, 2) AS resent_dollars
FROM (
    SELECT *, row_number() OVER copies AS copy_no, dense_rank() OVER copies AS load_no
    FROM (
        SELECT 'retail_sales', row(*COLUMNS(* EXCLUDE load_date))::VARCHAR, sales_dollars, load_date
        FROM retail_sales
        UNION ALL
        SELECT 'purchases', row(*COLUMNS(* EXCLUDE load_date))::VARCHAR, dollars, load_date
        FROM purchases
        UNION ALL
        SELECT 'invoice_purchases', row(*COLUMNS(* EXCLUDE load_date))::VARCHAR, dollars, load_date
        FROM invoice_purchases
    ) AS lines (source, content, dollars, load_date)
    WINDOW copies AS (PARTITION BY source, content ORDER BY load_date)
)
GROUP BY ALL
