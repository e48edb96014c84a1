-- The distinct typed customers that pass the drop rules.
SELECT * EXCLUDE (lote) FROM clean_customers
