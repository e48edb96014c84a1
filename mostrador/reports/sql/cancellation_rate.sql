-- Cancelled orders per month and channel.
SELECT CAST(year(fecha_pedido) AS INTEGER) AS anio, CAST(month(fecha_pedido) AS INTEGER) AS mes, canal_venta,
       count(*) AS pedidos, count(*) FILTER (estado_pedido = 'cancelado') AS cancelados,
       count(*) FILTER (estado_pedido = 'en_proceso') AS en_proceso,
       cancelados / nullif(pedidos - en_proceso, 0) AS cancel_rate,
       CAST(coalesce(sum(total_pedido) FILTER (estado_pedido = 'cancelado'), 0) AS DECIMAL(37, 2)) AS total_cancelado
FROM current_orders
WHERE fecha_pedido IS NOT NULL
GROUP BY anio, mes, canal_venta
