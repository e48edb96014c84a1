-- The mean of the fact's totals per order.
SELECT CAST(avg(ticket) AS DOUBLE) AS ticket_promedio, count(*) AS pedidos
FROM (SELECT sum(monto_total) AS ticket FROM fact GROUP BY order_id)
