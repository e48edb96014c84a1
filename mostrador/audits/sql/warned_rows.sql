-- The clean rows that break a warn rule.
SELECT 'clientes' AS dataset, 'email_formato_valido' AS rule, customer_id AS record_id, audit_timestamp,
       email AS bad_text, CAST(NULL AS DECIMAL(12, 2)) AS bad_number
FROM distinct_customers
WHERE is_clean AND NOT has_email
UNION ALL
SELECT 'productos', 'stock_no_negativo', product_id, audit_timestamp, NULL, CAST(stock_actual AS DECIMAL(12, 2))
FROM distinct_products
WHERE is_clean AND NOT has_stock
UNION ALL
SELECT 'pedidos', 'total_pedido_no_negativo', order_id, audit_timestamp, NULL, total_pedido
FROM distinct_orders
WHERE is_clean AND NOT has_total
