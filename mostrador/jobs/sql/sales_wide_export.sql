-- The sales with their calendar, customer and product attributes.
SELECT order_item_id, order_id, fecha, anio, trimestre, mes, isodow(fecha) > 5 AS es_fin_de_semana, canal_venta,
       estado_pedido, customer_key, segmento, pais, ciudad, product_key, nombre_producto, categoria, subcategoria,
       proveedor, precio_lista, cantidad, monto_total
FROM sales
