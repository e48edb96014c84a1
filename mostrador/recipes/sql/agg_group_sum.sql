-- The fact's sales per status.
SELECT estado_pedido, CAST(sum(monto_total) AS DECIMAL(37, 2)) AS ventas FROM fact GROUP BY estado_pedido
