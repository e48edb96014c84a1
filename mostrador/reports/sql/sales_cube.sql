-- Totals for every combination of year, channel, segment and status.
SELECT CAST(grouping(anio, canal_venta, segmento, estado_pedido) AS INTEGER) AS rolled_up, anio, canal_venta, segmento,
       estado_pedido, CAST(sum(monto_total) AS DECIMAL(37, 2)) AS ventas, count(DISTINCT order_id) AS pedidos,
       count(DISTINCT customer_key) AS clientes, ventas / pedidos AS ticket_promedio
FROM sales
GROUP BY CUBE (anio, canal_venta, segmento, estado_pedido)
HAVING count(*) > 0
