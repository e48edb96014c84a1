-- The distinct typed orders that pass the drop rules.
SELECT * EXCLUDE (lote) FROM clean_orders
