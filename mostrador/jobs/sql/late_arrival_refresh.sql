-- The state of silver and the fact after each delivery. A combination enters with the last of its parts.
WITH lines AS (
    SELECT min(lote) AS arrived, min(complete_since) FILTER (in_fact) AS placed
    FROM combinations
    GROUP BY order_item_id, order_id, product_id, cantidad, precio_unitario, descuento, audit_timestamp
)
SELECT lote,
       (SELECT count(*) FROM lines WHERE arrived <= lote) AS silver_lines,
       (SELECT count(*) FROM combinations WHERE in_fact AND complete_since <= deliveries.lote) AS fact_rows,
       (
           SELECT CAST(coalesce(sum(monto_total), 0) AS DECIMAL(37, 2))
           FROM combinations
           WHERE in_fact AND complete_since <= deliveries.lote
       ) AS ventas,
       (SELECT count(*) FROM lines WHERE arrived <= lote AND (placed IS NULL OR placed > lote)) AS lines_out,
       (SELECT count(*) FROM lines WHERE arrived < lote AND placed = lote) AS lines_recovered
FROM deliveries
