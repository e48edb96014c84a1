-- The delivered records of each entity, parsed from the archived files.
csv_lines AS (
    SELECT archivo_id, entidad, lote, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_number
    FROM (
        SELECT *,
               list_filter(regexp_split_to_array(contenido, '\r?\n'), lambda line: regexp_matches(line, '\S')) AS lines
        FROM archivos
        WHERE entidad IN ('clientes', 'productos')
    )
),
csv_records AS (
    SELECT archivo_id, entidad, lote,
           list_transform(
               regexp_extract_all(',' || line, ',("[^"]*"|[^,]*)', 1),
               lambda field: nullif(regexp_replace(field, '^"(.*)"$', '\1'), '')
           ) AS fields
    FROM csv_lines
    WHERE line_number > 1
),
json_records AS (
    SELECT archivo_id, entidad, lote,
           unnest(json_extract(CASE WHEN json_valid(contenido) THEN contenido ELSE '[{}]' END, '$[*]')) AS record
    FROM archivos
    WHERE entidad IN ('pedidos', 'detalle_pedidos') AND regexp_matches(contenido, '\S')
),
customer_records AS (
    SELECT fields[1] AS customer_id, fields[2] AS nombre, fields[3] AS apellido, fields[4] AS email,
           fields[5] AS ciudad, fields[6] AS pais, fields[7] AS fecha_registro, fields[8] AS segmento,
           fields[9] AS audit_timestamp, archivo_id, lote
    FROM csv_records
    WHERE entidad = 'clientes'
),
product_records AS (
    SELECT fields[1] AS product_id, fields[2] AS nombre_producto, fields[3] AS categoria, fields[4] AS subcategoria,
           fields[5] AS precio_unitario, fields[6] AS proveedor, fields[7] AS stock_actual,
           fields[8] AS audit_timestamp, archivo_id, lote
    FROM csv_records
    WHERE entidad = 'productos'
),
order_records AS (
    SELECT record ->> 'order_id' AS order_id, record ->> 'customer_id' AS customer_id,
           record ->> 'fecha_pedido' AS fecha_pedido, record ->> 'canal_venta' AS canal_venta,
           record ->> 'estado_pedido' AS estado_pedido, record ->> 'total_pedido' AS total_pedido,
           record ->> 'audit_timestamp' AS audit_timestamp, archivo_id, lote
    FROM json_records
    WHERE entidad = 'pedidos'
),
line_records AS (
    SELECT record ->> 'order_item_id' AS order_item_id, record ->> 'order_id' AS order_id,
           record ->> 'product_id' AS product_id, record ->> 'cantidad' AS cantidad,
           record ->> 'precio_unitario' AS precio_unitario, record ->> 'descuento' AS descuento,
           record ->> 'audit_timestamp' AS audit_timestamp, archivo_id, lote
    FROM json_records
    WHERE entidad = 'detalle_pedidos'
)
