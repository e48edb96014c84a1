-- Each customer's scores, from the number of customers who are strictly worse.
SELECT *,
       CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INTEGER) AS r_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER () AS INTEGER) AS f_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER () AS INTEGER) AS m_score
FROM (
    SELECT customer_key, CAST((SELECT max(fecha) FROM sales) - max(fecha) AS INTEGER) AS recency_days,
           count(DISTINCT order_id) AS frequency, CAST(sum(monto_total) AS DECIMAL(37, 2)) AS monetary
    FROM sales
    GROUP BY customer_key
)
