-- Deliveries only add gold rows: release 1 has those before the last, release 2 adds the rest, release 3 removes them.
WITH last_delivery AS (SELECT max(lote) AS lote FROM deliveries),
early_days AS (
    SELECT min(fecha_pedido) AS first_day, max(fecha_pedido) AS last_day
    FROM clean_orders
    WHERE lote < (SELECT lote FROM last_delivery)
),
gold_rows AS (
    SELECT 'fact_ventas' AS dataset, complete_since < (SELECT lote FROM last_delivery) AS is_early, monto_total
    FROM combinations
    WHERE in_fact
    UNION ALL SELECT 'dim_cliente', lote < (SELECT lote FROM last_delivery), NULL FROM clean_customers
    UNION ALL SELECT 'dim_producto', lote < (SELECT lote FROM last_delivery), NULL FROM clean_products
    UNION ALL SELECT 'dim_fecha', (fecha BETWEEN first_day AND last_day) IS TRUE, NULL FROM calendar, early_days
),
steps AS (
    SELECT *, unnest(['dim_cliente', 'dim_producto', 'dim_fecha', 'fact_ventas']) AS dataset
    FROM (VALUES (1, true, 1), (2, false, 1), (3, false, -1)) AS step("release", is_early, direction)
)
SELECT "release", steps.dataset,
       count(gold_rows.dataset) FILTER (direction > 0) AS rows_added,
       count(gold_rows.dataset) FILTER (direction < 0) AS rows_removed,
       CAST(if(steps.dataset = 'fact_ventas', coalesce(sum(direction * monto_total), 0), NULL) AS DECIMAL(37, 2))
           AS sales_change
FROM steps
LEFT JOIN gold_rows ON gold_rows.dataset = steps.dataset AND gold_rows.is_early = steps.is_early
GROUP BY "release", steps.dataset
