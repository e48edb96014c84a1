-- Each order day and whether it falls on a weekend.
SELECT DISTINCT fecha_pedido AS fecha, (isodow(fecha) > 5) IS TRUE AS es_fin_de_semana FROM clean_orders
