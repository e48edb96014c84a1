-- One row per clean version of a product.
SELECT product_id AS product_key, * EXCLUDE (audit_timestamp, lote) RENAME (precio_unitario AS precio_lista)
FROM clean_products
