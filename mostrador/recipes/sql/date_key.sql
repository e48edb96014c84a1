-- Each order day and its key.
SELECT DISTINCT fecha_pedido AS fecha, CAST(strftime(fecha, '%Y%m%d') AS INTEGER) AS date_key FROM clean_orders
