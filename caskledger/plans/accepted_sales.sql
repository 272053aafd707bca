-- The sales records of the accepted deliveries.
-- uses: bronze_sales, accepted_deliveries
SELECT * FROM bronze_sales JOIN accepted_deliveries USING (delivery_id)
