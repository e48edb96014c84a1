-- Every raw product row, typed.
SELECT * EXCLUDE (_source_file, _ingested_at, lote) FROM typed_products
