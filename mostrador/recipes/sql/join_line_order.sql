-- Each clean line with its order headers.
SELECT order_item_id, order_id, fecha_pedido, canal_venta, estado_pedido
FROM clean_lines LEFT JOIN clean_orders USING (order_id)
