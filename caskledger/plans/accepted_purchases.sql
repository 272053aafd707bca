-- The purchase records of the accepted deliveries.
-- uses: bronze_purchases, accepted_deliveries
SELECT * FROM bronze_purchases JOIN accepted_deliveries USING (delivery_id)
