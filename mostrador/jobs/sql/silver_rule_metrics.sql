-- Passed and failed distinct rows for each silver rule.
SELECT dataset, rule, severity, passed, checked - passed AS failed
FROM (
    SELECT 'clientes' AS dataset, count(*) AS checked,
           unnest(['pk_customer_id_no_nulo', 'email_formato_valido', 'segmento_permitido']) AS rule,
           unnest(['drop', 'warn', 'drop']) AS severity,
           unnest([count(*) FILTER (has_id), count(*) FILTER (has_email), count(*) FILTER (has_segment)]) AS passed
    FROM distinct_customers
    UNION ALL
    SELECT 'productos', count(*),
           unnest(['pk_product_id_no_nulo', 'precio_mayor_a_cero', 'stock_no_negativo']),
           unnest(['drop', 'drop', 'warn']),
           unnest([count(*) FILTER (has_id), count(*) FILTER (has_price), count(*) FILTER (has_stock)])
    FROM distinct_products
    UNION ALL
    SELECT 'pedidos', count(*),
           unnest(['pk_order_id_no_nulo', 'estado_pedido_permitido', 'total_pedido_no_negativo']),
           unnest(['drop', 'drop', 'warn']),
           unnest([count(*) FILTER (has_id), count(*) FILTER (has_status), count(*) FILTER (has_total)])
    FROM distinct_orders
    UNION ALL
    SELECT 'detalle_pedidos', count(*),
           unnest(['pk_order_item_id_no_nulo', 'cantidad_mayor_a_cero', 'fks_no_nulas']),
           unnest(['drop', 'drop', 'fail']),
           unnest([count(*) FILTER (has_id), count(*) FILTER (has_quantity), count(*) FILTER (has_keys)])
    FROM distinct_lines
)
