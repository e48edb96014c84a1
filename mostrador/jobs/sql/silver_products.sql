-- The distinct typed products that pass the drop rules.
SELECT * EXCLUDE (lote) FROM clean_products
