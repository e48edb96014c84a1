-- The customers without a sale, and those silent for over three times their median gap.
WITH gaps AS (
    SELECT *, fecha - lag(fecha) OVER (PARTITION BY customer_key ORDER BY fecha) AS gap
    FROM (SELECT DISTINCT customer_key, fecha FROM sales)
)
SELECT customer_id AS customer_key, segmento, if(count(fecha) = 0, 'never_bought', 'lapsed') AS state,
       count(fecha) AS purchase_days, median(gap) AS median_gap,
       CAST((SELECT max(fecha) FROM sales) - max(fecha) AS INTEGER) AS silent_days
FROM current_customers LEFT JOIN gaps ON gaps.customer_key = customer_id
GROUP BY customer_id, segmento
HAVING purchase_days = 0 OR (purchase_days >= 3 AND silent_days > 3 * median_gap)
