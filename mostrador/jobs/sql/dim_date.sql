-- The calendar with its attributes.
SELECT CAST(strftime(fecha, '%Y%m%d') AS INTEGER) AS date_key, fecha, CAST(year(fecha) AS INTEGER) AS anio,
       CAST(quarter(fecha) AS INTEGER) AS trimestre, CAST(month(fecha) AS INTEGER) AS mes,
       monthname(fecha) AS nombre_mes, CAST(day(fecha) AS INTEGER) AS dia, dayname(fecha) AS nombre_dia,
       isodow(fecha) > 5 AS es_fin_de_semana
FROM calendar
