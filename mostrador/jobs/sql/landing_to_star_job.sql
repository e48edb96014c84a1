-- The rows in each of the twelve tables, and the fact's sales.
SELECT 'gold' AS layer, 'fact_ventas' AS dataset, count(*) AS row_count,
       CAST(coalesce(sum(monto_total), 0) AS DECIMAL(37, 2)) AS ventas
FROM fact
UNION ALL SELECT 'gold', 'dim_cliente', count(*), NULL FROM clean_customers
UNION ALL SELECT 'gold', 'dim_producto', count(*), NULL FROM clean_products
UNION ALL SELECT 'gold', 'dim_fecha', count(*), NULL FROM calendar
UNION ALL SELECT 'silver', 'clientes', count(*), NULL FROM clean_customers
UNION ALL SELECT 'silver', 'productos', count(*), NULL FROM clean_products
UNION ALL SELECT 'silver', 'pedidos', count(*), NULL FROM clean_orders
UNION ALL SELECT 'silver', 'detalle_pedidos', count(*), NULL FROM clean_lines
UNION ALL SELECT 'bronze', 'clientes_raw', count(*), NULL FROM customer_records
UNION ALL SELECT 'bronze', 'productos_raw', count(*), NULL FROM product_records
UNION ALL SELECT 'bronze', 'pedidos_raw', count(*), NULL FROM order_records
UNION ALL SELECT 'bronze', 'detalle_pedidos_raw', count(*), NULL FROM line_records
