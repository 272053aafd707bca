-- The six reports, computed from the accepted deliveries instead of the source tables.
-- uses: accepted_sales as retail_sales, accepted_purchases as purchases, export_reports
SELECT * FROM export_reports
