-- Each clean line with the keys of its product.
SELECT order_item_id, line.product_id, product.product_id AS product_key
FROM clean_lines AS line LEFT JOIN clean_products AS product ON product.product_id = line.product_id
