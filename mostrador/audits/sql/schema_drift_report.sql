-- The keys and positions in the archived files for which bronze has no column.
WITH declared (entidad, names) AS (
    VALUES ('clientes', ['customer_id', 'nombre', 'apellido', 'email', 'ciudad', 'pais', 'fecha_registro', 'segmento',
                         'audit_timestamp']),
           ('productos', ['product_id', 'nombre_producto', 'categoria', 'subcategoria', 'precio_unitario', 'proveedor',
                          'stock_actual', 'audit_timestamp']),
           ('pedidos', ['order_id', 'customer_id', 'fecha_pedido', 'canal_venta', 'estado_pedido', 'total_pedido',
                        'audit_timestamp']),
           ('detalle_pedidos', ['order_item_id', 'order_id', 'product_id', 'cantidad', 'precio_unitario', 'descuento',
                                'audit_timestamp'])
),
found AS (
    SELECT entidad, archivo_id, lote, '#' || unnest(range(len(names) + 1, len(fields) + 1)) AS field_name
    FROM csv_records JOIN declared USING (entidad)
    UNION ALL
    SELECT entidad, archivo_id, lote, unnest(list_distinct(json_keys(record)))
    FROM json_records
    QUALIFY bool_and(json_type(record) = 'OBJECT') OVER (PARTITION BY archivo_id)
)
SELECT entidad, field_name, count(*) AS records, count(DISTINCT archivo_id) AS files, min(lote) AS first_lote,
       max(lote) AS last_lote,
       CASE WHEN list_contains(names, lower(field_name)) AND strlen(field_name) = length(field_name)
            THEN lower(field_name) END AS resembles
FROM found JOIN declared USING (entidad)
WHERE NOT list_contains(names, field_name)
GROUP BY entidad, field_name, names
