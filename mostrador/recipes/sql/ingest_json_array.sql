-- Every record in the order files, as text.
SELECT * EXCLUDE (archivo_id, lote) FROM order_records
