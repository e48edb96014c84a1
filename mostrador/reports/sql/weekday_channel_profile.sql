-- Average daily sales per weekday and channel.
SELECT dayname(fecha) AS nombre_dia, isodow(fecha) > 5 AS es_fin_de_semana, count(DISTINCT fecha) AS day_count,
       coalesce(sum(monto_total) FILTER (canal_venta = 'web'), 0) / day_count AS web,
       coalesce(sum(monto_total) FILTER (canal_venta = 'app_movil'), 0) / day_count AS app_movil,
       coalesce(sum(monto_total) FILTER (canal_venta = 'tienda_fisica'), 0) / day_count AS tienda_fisica,
       coalesce(sum(monto_total) FILTER ((canal_venta IN ('web', 'app_movil', 'tienda_fisica')) IS NOT TRUE), 0)
           / day_count AS otros
FROM calendar LEFT JOIN sales USING (fecha)
GROUP BY nombre_dia, es_fin_de_semana
