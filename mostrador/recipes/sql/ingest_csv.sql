-- Every record in the customer files, as text.
SELECT * EXCLUDE (archivo_id, lote) FROM customer_records
