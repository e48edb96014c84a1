-- Passed and failed rows for each gold rule.
SELECT dataset, rule, severity, passed, checked - passed AS failed
FROM (
    SELECT 'fact_ventas' AS dataset, count(*) AS checked,
           unnest(['fk_customer_key_presente', 'fk_product_key_presente', 'fk_date_key_presente',
                   'cantidad_positiva', 'monto_total_no_negativo', 'precio_unitario_no_negativo']) AS rule,
           unnest(['drop', 'drop', 'drop', 'drop', 'drop', 'warn']) AS severity,
           unnest([count(customer_key), count(product_key), count(date_key), count(*) FILTER (cantidad > 0),
                   count(*) FILTER (monto_total >= 0), count(*) FILTER (precio_unitario >= 0)]) AS passed
    FROM combinations
    UNION ALL SELECT 'dim_cliente', count(*), 'pk_customer_key_no_nulo', 'drop', count(customer_id) FROM clean_customers
    UNION ALL SELECT 'dim_producto', count(*), 'pk_product_key_no_nulo', 'drop', count(product_id) FROM clean_products
    UNION ALL SELECT 'dim_fecha', count(*), 'pk_date_key_no_nulo', 'drop', count(fecha) FROM calendar
)
