-- Orders, units and sales per quarter, city and supplier, over every combination of the fact with its dimensions.
SELECT date_key // 10000 AS anio, (date_key // 100 % 100 + 2) // 3 AS trimestre, ciudad, proveedor,
       count(DISTINCT order_id) AS pedidos, CAST(sum(cantidad) AS BIGINT) AS unidades,
       CAST(sum(monto_total) AS DECIMAL(37, 2)) AS ventas
FROM fact
JOIN clean_customers ON customer_id = customer_key
JOIN clean_products ON product_id = product_key
GROUP BY ALL
