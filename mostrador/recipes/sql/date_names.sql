-- Each order day and the names of its month and weekday.
SELECT DISTINCT fecha_pedido AS fecha, monthname(fecha) AS nombre_mes, dayname(fecha) AS nombre_dia FROM clean_orders
