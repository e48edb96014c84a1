-- The ten customers with the highest sales in the fact.
SELECT CAST(row_number() OVER (ORDER BY sum(monto_total) DESC, customer_key) AS INTEGER) AS position, customer_key,
       CAST(sum(monto_total) AS DECIMAL(37, 2)) AS ventas
FROM fact
GROUP BY customer_key
QUALIFY position <= 10
