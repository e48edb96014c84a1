-- The eight tables loaded afresh at each moment under the rules of that moment, and compared with the one before.
WITH moments AS (
    SELECT *, (SELECT max(lote) FROM deliveries) - if(step < 3, 1, 0) AS as_of
    FROM (VALUES (1, 'loaded'), (2, 'backfilled'), (3, 'resumed')) AS steps (step, moment)
),
buyers AS (SELECT * FROM moments JOIN clean_customers ON lote <= as_of),
products AS (SELECT * FROM moments JOIN clean_products ON lote <= as_of),
lines AS (SELECT * FROM moments JOIN clean_lines ON lote <= as_of),
headers AS (
    SELECT *
    FROM moments JOIN distinct_orders ON lote <= as_of
    WHERE if(step = 1, is_clean, has_id AND canal_venta IN ('web', 'app_movil', 'tienda_fisica'))
),
days AS (
    SELECT step, unnest(generate_series(min(fecha_pedido), max(fecha_pedido), INTERVAL 1 DAY)) AS fecha
    FROM headers
    GROUP BY step
),
contents (step, dataset, content, monto_total) AS (
    SELECT step, 'fact_ventas',
           to_json(row(order_item_id, order_id, canal_venta, estado_pedido, customer_id, product_id, fecha_pedido,
                       cantidad, lines.precio_unitario, descuento)),
           monto_total
    FROM lines
    JOIN headers USING (step, order_id)
    JOIN buyers USING (step, customer_id)
    JOIN products USING (step, product_id)
    WHERE fecha_pedido IS NOT NULL AND monto_total >= 0
    UNION ALL
    SELECT step, 'pedidos',
           to_json(row(order_id, customer_id, fecha_pedido, canal_venta, estado_pedido, total_pedido, audit_timestamp)),
           NULL
    FROM headers
    UNION ALL SELECT step, 'dim_fecha', to_json(fecha), NULL FROM days
    -- The other tables only grow, so their rows need not be told apart.
    UNION ALL SELECT step, unnest(['clientes', 'dim_cliente']), to_json(0), NULL FROM buyers
    UNION ALL SELECT step, unnest(['productos', 'dim_producto']), to_json(0), NULL FROM products
    UNION ALL SELECT step, 'detalle_pedidos', to_json(0), NULL FROM lines
),
compared AS (
    SELECT step + later AS step, dataset, content, count(*) FILTER (later = 0) AS copies,
           count(*) FILTER (later = 1) AS former_copies, sum(monto_total) FILTER (later = 0) AS amount
    FROM contents, (VALUES (0), (1)) AS shifts (later)
    GROUP BY step + later, dataset, content
)
SELECT moment, dataset, CAST(coalesce(sum(copies), 0) AS BIGINT) AS row_count,
       CAST(sum(greatest(copies - former_copies, 0)) AS BIGINT) AS rows_gained,
       CAST(sum(greatest(former_copies - copies, 0)) AS BIGINT) AS rows_lost,
       CAST(if(dataset = 'fact_ventas', coalesce(sum(amount), 0), NULL) AS DECIMAL(37, 2)) AS ventas
FROM moments
CROSS JOIN unnest(['clientes', 'productos', 'pedidos', 'detalle_pedidos',
                   'dim_cliente', 'dim_producto', 'dim_fecha', 'fact_ventas']) AS datasets (dataset)
LEFT JOIN compared USING (step, dataset)
GROUP BY moment, dataset
