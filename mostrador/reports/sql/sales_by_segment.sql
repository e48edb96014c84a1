-- The fact's sales under every clean version of their customer.
SELECT segmento, CAST(sum(monto_total) AS DECIMAL(37, 2)) AS ventas
FROM fact JOIN clean_customers ON customer_id = customer_key
GROUP BY segmento
