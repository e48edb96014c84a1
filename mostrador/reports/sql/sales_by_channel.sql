-- The fact's sales per channel.
SELECT canal_venta, CAST(sum(monto_total) AS DECIMAL(37, 2)) AS ventas FROM fact GROUP BY canal_venta
