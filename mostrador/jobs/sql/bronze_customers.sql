-- Every record in the archived files, as text, with the id of its file.
SELECT * EXCLUDE (lote) FROM customer_records
