-- The five products with the most units in each country and quarter.
SELECT pais, anio, trimestre,
       CAST(row_number() OVER (PARTITION BY pais, anio, trimestre ORDER BY sum(cantidad) DESC, product_key) AS INTEGER)
           AS position,
       product_key, nombre_producto, CAST(sum(cantidad) AS BIGINT) AS unidades,
       CAST(sum(monto_total) AS DECIMAL(37, 2)) AS ventas
FROM sales
GROUP BY pais, anio, trimestre, product_key, nombre_producto
QUALIFY position <= 5
