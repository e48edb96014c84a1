-- Order values at fixed positions of their sorted list, per channel and segment.
SELECT canal_venta, segmento, pedidos, tickets[(25 * pedidos + 99) // 100] AS p25,
       tickets[(50 * pedidos + 99) // 100] AS p50, tickets[(90 * pedidos + 99) // 100] AS p90,
       tickets[(99 * pedidos + 99) // 100] AS p99, tickets[-1] AS max_ticket
FROM (
    SELECT canal_venta, segmento, count(*) AS pedidos, list(ticket ORDER BY ticket) AS tickets
    FROM (
        SELECT order_id, canal_venta, segmento, CAST(sum(monto_total) AS DECIMAL(37, 2)) AS ticket
        FROM sales
        GROUP BY ALL
    )
    GROUP BY ALL
)
