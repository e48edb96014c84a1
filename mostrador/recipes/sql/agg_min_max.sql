-- The first and last day of the clean orders.
SELECT min(fecha_pedido) AS first_day, max(fecha_pedido) AS last_day FROM clean_orders
