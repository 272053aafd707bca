-- The deliveries without a missing or failed file.
-- uses: ingest_bronze
SELECT delivery_id
FROM ingest_bronze
GROUP BY delivery_id
HAVING bool_and(status IN ('loaded', 'empty'))
