-- Gross and net sales per category and discount.
SELECT categoria, descuento, count(*) AS sale_count, CAST(sum(cantidad) AS BIGINT) AS unidades,
       CAST(sum(cantidad * CAST(precio_unitario AS DECIMAL(26, 2))) AS DECIMAL(37, 2)) AS bruto,
       CAST(sum(monto_total) AS DECIMAL(37, 2)) AS ventas, CAST(bruto - ventas AS DECIMAL(37, 2)) AS descontado,
       descuento NOT BETWEEN 0 AND 1 AS out_of_range
FROM sales
GROUP BY categoria, descuento
