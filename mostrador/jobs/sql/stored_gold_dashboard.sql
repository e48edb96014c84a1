-- The four dashboard reports in one table.
SELECT report, label, position, product_key, unidades, CAST(ventas AS DECIMAL(37, 2)) AS ventas, ticket_promedio,
       pedidos
FROM (
    SELECT 'avg_order_ticket' AS report, CAST(avg(ticket) AS DOUBLE) AS ticket_promedio, count(*) AS pedidos
    FROM (SELECT sum(monto_total) AS ticket FROM fact GROUP BY order_id)
    UNION ALL BY NAME
    SELECT 'sales_by_segment' AS report, segmento AS label, sum(monto_total) AS ventas
    FROM fact JOIN clean_customers ON customer_id = customer_key
    GROUP BY segmento
    UNION ALL BY NAME
    SELECT 'sales_by_channel' AS report, canal_venta AS label, sum(monto_total) AS ventas FROM fact GROUP BY canal_venta
    UNION ALL BY NAME
    SELECT 'top_products' AS report, nombre_producto AS label, product_key, CAST(sum(cantidad) AS BIGINT) AS unidades,
           CAST(row_number() OVER (ORDER BY sum(cantidad) DESC, product_key, nombre_producto) AS INTEGER) AS position
    FROM fact JOIN clean_products ON product_id = product_key
    GROUP BY product_key, nombre_producto
    QUALIFY position <= 10
)
