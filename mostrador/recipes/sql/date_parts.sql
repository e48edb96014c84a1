-- Each order day and its parts.
SELECT DISTINCT fecha_pedido AS fecha, CAST(year(fecha) AS INTEGER) AS anio,
       CAST(quarter(fecha) AS INTEGER) AS trimestre,
       CAST(month(fecha) AS INTEGER) AS mes, CAST(day(fecha) AS INTEGER) AS dia
FROM clean_orders
