-- Volume, first copies, clean rows and delay per delivered file.
WITH records AS (
    SELECT 'clientes' AS dataset, _source_file, _ingested_at, audit_timestamp, is_clean,
           to_json(row(customer_id, nombre, apellido, email, ciudad, pais, fecha_registro, segmento)) AS content
    FROM judged_customers
    UNION ALL
    SELECT 'productos', _source_file, _ingested_at, audit_timestamp, is_clean,
           to_json(row(product_id, nombre_producto, categoria, subcategoria, precio_unitario, proveedor, stock_actual))
    FROM judged_products
    UNION ALL
    SELECT 'pedidos', _source_file, _ingested_at, audit_timestamp, is_clean,
           to_json(row(order_id, customer_id, fecha_pedido, canal_venta, estado_pedido, total_pedido))
    FROM judged_orders
    UNION ALL
    SELECT 'detalle_pedidos', _source_file, _ingested_at, audit_timestamp, is_clean,
           to_json(row(order_item_id, order_id, product_id, cantidad, precio_unitario, descuento))
    FROM judged_lines
)
SELECT dataset, _source_file AS source_file, count(*) AS raw_rows, count(*) FILTER (is_first) AS new_rows,
       count(*) FILTER (is_first AND is_clean) AS kept_rows, min(_ingested_at) AS ingested_at,
       max(date_sub('second', audit_timestamp, _ingested_at)) AS max_delay_seconds
FROM (
    SELECT *, row_number() OVER (PARTITION BY dataset, content, audit_timestamp ORDER BY _ingested_at, _source_file) = 1
               AS is_first
    FROM records
)
GROUP BY dataset, _source_file
