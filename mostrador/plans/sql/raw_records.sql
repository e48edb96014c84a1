-- The delivered records of each entity, taken from the raw tables.
customer_records AS (SELECT * FROM clientes_raw),
product_records AS (SELECT * FROM productos_raw),
order_records AS (SELECT * FROM pedidos_raw),
line_records AS (SELECT * FROM detalle_pedidos_raw)
