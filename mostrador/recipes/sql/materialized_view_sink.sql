-- The latest version of each product.
SELECT * EXCLUDE (lote) FROM current_products
