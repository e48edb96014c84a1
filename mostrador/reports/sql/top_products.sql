-- The ten products and names with the most units in the fact.
SELECT CAST(row_number() OVER (ORDER BY sum(cantidad) DESC, product_key, nombre_producto) AS INTEGER) AS position,
       product_key, nombre_producto, CAST(sum(cantidad) AS BIGINT) AS unidades
FROM fact JOIN clean_products ON product_id = product_key
GROUP BY product_key, nombre_producto
QUALIFY position <= 10
