-- The distinct typed orders.
SELECT DISTINCT * EXCLUDE (_source_file, _ingested_at, lote) FROM typed_orders
