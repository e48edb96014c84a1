-- The mean of the fact's totals per customer.
SELECT CAST(avg(spend) AS DOUBLE) AS mean_spend, count(*) AS customers
FROM (SELECT sum(monto_total) AS spend FROM fact GROUP BY customer_key)
