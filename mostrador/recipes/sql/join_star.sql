-- The fact's totals per country and category.
SELECT pais, categoria, count(*) AS fact_rows, CAST(sum(monto_total) AS DECIMAL(37, 2)) AS ventas
FROM fact JOIN clean_customers ON customer_id = customer_key JOIN clean_products ON product_id = product_key
GROUP BY ALL
