-- The one-row-per-line fact, recomputed as of each delivery and compared with the one before.
WITH steps AS (SELECT lote AS as_of, row_number() OVER (ORDER BY lote) AS step FROM deliveries),
lines AS (
    SELECT *
    FROM steps JOIN clean_lines ON lote <= as_of
    QUALIFY row_number() OVER (
        PARTITION BY step, order_item_id
        ORDER BY audit_timestamp DESC, order_id DESC, product_id DESC, cantidad DESC, precio_unitario DESC,
                 descuento DESC
    ) = 1
),
headers AS (
    SELECT *
    FROM steps JOIN clean_orders ON lote <= as_of
    QUALIFY row_number() OVER (
        PARTITION BY step, order_id
        ORDER BY audit_timestamp DESC, customer_id DESC, fecha_pedido DESC, canal_venta DESC, estado_pedido DESC
    ) = 1
),
states AS (
    SELECT step, order_item_id, monto_total,
           to_json(row(order_id, canal_venta, estado_pedido, customer_id, product_id, fecha_pedido, cantidad,
                       precio_unitario, descuento)) AS content
    FROM lines JOIN headers USING (step, as_of, order_id)
    JOIN (SELECT customer_id, min(lote) AS customer_since FROM clean_customers GROUP BY ALL) USING (customer_id)
    JOIN (SELECT product_id, min(lote) AS product_since FROM clean_products GROUP BY ALL) USING (product_id)
    WHERE fecha_pedido IS NOT NULL AND monto_total >= 0 AND greatest(customer_since, product_since) <= as_of
),
compared AS (
    SELECT *
    FROM states
    FULL JOIN (SELECT step + 1 AS step, order_item_id, content AS former FROM states) USING (step, order_item_id)
)
SELECT as_of AS lote, count(content) FILTER (former IS NULL) AS inserted,
       count(*) FILTER (content != former) AS updated,
       count(former) FILTER (content IS NULL) AS deleted, count(content) AS rows_total,
       CAST(coalesce(sum(monto_total), 0) AS DECIMAL(37, 2)) AS ventas
FROM steps LEFT JOIN compared USING (step)
GROUP BY as_of
