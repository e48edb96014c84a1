-- The days on which a category strays over three deviations from the same weekday's last eight.
WITH series AS (
    SELECT days.categoria, days.fecha, CAST(coalesce(sum(monto_total), 0) AS DECIMAL(37, 2)) AS ventas
    FROM (SELECT categoria, unnest((SELECT list(fecha) FROM calendar)) AS fecha FROM sales GROUP BY categoria) AS days
    LEFT JOIN sales ON sales.categoria IS NOT DISTINCT FROM days.categoria AND sales.fecha = days.fecha
    GROUP BY ALL
)
SELECT *, CAST(avg(ventas) OVER weeks AS DOUBLE) AS expected, (ventas - expected) / stddev_samp(ventas) OVER weeks AS z
FROM series
WINDOW weeks AS (PARTITION BY categoria, isodow(fecha) ORDER BY fecha ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER weeks = 8 AND count(DISTINCT ventas) OVER weeks > 1 AND abs(z) > 3
