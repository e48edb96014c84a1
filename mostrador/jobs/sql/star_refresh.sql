-- Rows checked, kept, dropped and warned about in each silver and gold table.
WITH checked AS (
    SELECT 'clientes' AS dataset, is_clean AS is_kept, NOT has_email AS is_warned FROM distinct_customers
    UNION ALL SELECT 'productos', is_clean, NOT has_stock FROM distinct_products
    UNION ALL SELECT 'pedidos', is_clean, NOT has_total FROM distinct_orders
    UNION ALL SELECT 'detalle_pedidos', is_clean, false FROM distinct_lines
    UNION ALL SELECT 'dim_cliente', true, false FROM clean_customers
    UNION ALL SELECT 'dim_producto', true, false FROM clean_products
    UNION ALL SELECT 'dim_fecha', true, false FROM calendar
    UNION ALL SELECT 'fact_ventas', in_fact, precio_unitario < 0 FROM combinations
)
SELECT dataset, count(is_kept) AS rows_checked, count(*) FILTER (is_kept) AS rows_kept,
       count(*) FILTER (NOT is_kept) AS rows_dropped, count(*) FILTER (is_kept AND is_warned) AS rows_warned
FROM unnest(['clientes', 'productos', 'pedidos', 'detalle_pedidos',
             'dim_cliente', 'dim_producto', 'dim_fecha', 'fact_ventas']) AS datasets (dataset)
LEFT JOIN checked USING (dataset)
GROUP BY dataset
