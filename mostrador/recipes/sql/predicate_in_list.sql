-- Each delivered status and whether it is allowed.
SELECT estado_pedido, count(*) AS raw_rows, estado_pedido IN ('completado', 'en_proceso', 'cancelado') AS is_allowed
FROM order_records
GROUP BY estado_pedido
