-- The fact's totals without the last delivery, twice, and then with it.
SELECT unnest(['before', 'after_failure']) AS moment, count(*) AS fact_rows,
       CAST(coalesce(sum(monto_total), 0) AS DECIMAL(37, 2)) AS ventas
FROM combinations
WHERE in_fact AND complete_since < (SELECT max(lote) FROM deliveries)
UNION ALL
SELECT 'after_retry', count(*), CAST(coalesce(sum(monto_total), 0) AS DECIMAL(37, 2)) FROM fact
