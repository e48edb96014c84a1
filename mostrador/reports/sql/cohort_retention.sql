-- The activity of each monthly cohort in every month since.
WITH activity AS (
    SELECT customer_key, monto_total, CAST(date_trunc('month', min(fecha) OVER customer) AS DATE) AS cohort,
           date_diff('month', min(fecha) OVER customer, fecha) AS month_offset
    FROM sales
    WINDOW customer AS (PARTITION BY customer_key)
),
grid AS (
    SELECT cohort, count(DISTINCT customer_key) AS cohort_size,
           unnest(generate_series(0, date_diff('month', cohort, (SELECT max(fecha) FROM sales)))) AS month_offset
    FROM activity
    GROUP BY cohort
)
SELECT cohort, CAST(month_offset AS INTEGER) AS month_offset, cohort_size, count(DISTINCT customer_key) AS active,
       active / cohort_size AS retention, CAST(coalesce(sum(monto_total), 0) AS DECIMAL(37, 2)) AS ventas
FROM grid LEFT JOIN activity USING (cohort, month_offset)
GROUP BY cohort, month_offset, cohort_size
