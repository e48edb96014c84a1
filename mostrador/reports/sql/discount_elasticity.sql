-- The least-squares line of log quantity on log price share, per category.
SELECT categoria, count(*) AS sale_count,
       CASE WHEN count(DISTINCT descuento) > 1 THEN regr_slope(ln(cantidad), ln(1 - descuento)) END AS elasticity,
       CASE WHEN count(DISTINCT descuento) > 1 THEN regr_intercept(ln(cantidad), ln(1 - descuento)) END AS intercept
FROM sales
WHERE descuento >= 0 AND descuento < 1
GROUP BY categoria
