-- Orders and sales per calendar day, with the trailing week and the year to date.
SELECT fecha, isodow(fecha) > 5 AS es_fin_de_semana, pedidos, ventas,
       CAST(sum(ventas) OVER (ORDER BY fecha ROWS 6 PRECEDING) AS DECIMAL(37, 2)) AS ventas_7d,
       CAST(sum(ventas) OVER (PARTITION BY year(fecha) ORDER BY fecha) AS DECIMAL(37, 2)) AS ventas_ytd
FROM (
    SELECT fecha, count(DISTINCT order_id) AS pedidos, CAST(coalesce(sum(monto_total), 0) AS DECIMAL(37, 2)) AS ventas
    FROM calendar LEFT JOIN sales USING (fecha)
    GROUP BY fecha
)
