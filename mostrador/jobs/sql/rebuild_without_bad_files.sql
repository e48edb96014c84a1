-- The fact's daily totals from the lines that occur in at least one file without a missing key.
WITH remaining AS (
    SELECT order_item_id, order_id, product_id, cantidad, precio_unitario, descuento, audit_timestamp
    FROM judged_lines
    QUALIFY bool_and(has_keys) OVER (PARTITION BY _source_file)
)
SELECT date_key, count(*) AS fact_rows, CAST(sum(monto_total) AS DECIMAL(37, 2)) AS ventas
FROM combinations AS line
SEMI JOIN remaining
    ON (line.order_item_id, line.order_id, line.product_id, line.cantidad)
        = (remaining.order_item_id, remaining.order_id, remaining.product_id, remaining.cantidad)
    AND line.precio_unitario = remaining.precio_unitario AND line.descuento = remaining.descuento
    AND line.audit_timestamp IS NOT DISTINCT FROM remaining.audit_timestamp
WHERE in_fact
GROUP BY date_key
