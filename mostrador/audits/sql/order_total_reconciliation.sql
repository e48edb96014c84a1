-- The current orders whose stated total is not confirmed by their lines.
WITH totals AS (
    SELECT order_id, total_pedido, count(order_item_id) AS line_count, count(monto_total) AS priced,
           CAST(coalesce(sum(monto_total), 0) AS DECIMAL(37, 2)) AS lines_total
    FROM current_orders LEFT JOIN current_lines USING (order_id)
    GROUP BY ALL
)
SELECT order_id,
       CASE WHEN line_count = 0 THEN 'no_lines' WHEN total_pedido IS NULL THEN 'no_total'
            WHEN priced < line_count THEN 'unpriced_lines' WHEN total_pedido != lines_total THEN 'mismatch'
       END AS finding,
       total_pedido, line_count, lines_total, CAST(total_pedido - lines_total AS DECIMAL(37, 2)) AS difference
FROM totals
WHERE finding IS NOT NULL
