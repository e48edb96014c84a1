-- Every raw product row with its lineage.
SELECT * EXCLUDE (lote) FROM product_records
