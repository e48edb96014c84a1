-- The fields of every raw product row.
SELECT * EXCLUDE (_source_file, _ingested_at, lote) FROM product_records
