-- The ids with several clean versions, and the fields in which these differ.
WITH versions AS (
    SELECT 'clientes' AS dataset, customer_id AS record_id, audit_timestamp,
           ['nombre', 'apellido', 'email', 'ciudad', 'pais', 'fecha_registro', 'segmento'] AS names,
           [nombre, apellido, email, ciudad, pais, fecha_registro::VARCHAR, segmento] AS content
    FROM clean_customers
    UNION ALL
    SELECT 'productos', product_id, audit_timestamp,
           ['nombre_producto', 'categoria', 'subcategoria', 'precio_unitario', 'proveedor', 'stock_actual'],
           [nombre_producto, categoria, subcategoria, precio_unitario::VARCHAR, proveedor, stock_actual::VARCHAR]
    FROM clean_products
    UNION ALL
    SELECT 'pedidos', order_id, audit_timestamp,
           ['customer_id', 'fecha_pedido', 'canal_venta', 'estado_pedido', 'total_pedido'],
           [customer_id::VARCHAR, fecha_pedido::VARCHAR, canal_venta, estado_pedido, total_pedido::VARCHAR]
    FROM clean_orders
    UNION ALL
    SELECT 'detalle_pedidos', order_item_id, audit_timestamp,
           ['order_id', 'product_id', 'cantidad', 'precio_unitario', 'descuento'],
           [order_id::VARCHAR, product_id::VARCHAR, cantidad::VARCHAR, precio_unitario::VARCHAR, descuento::VARCHAR]
    FROM clean_lines
),
repeated AS (
    SELECT dataset, record_id, names, count(*) AS versions, list(DISTINCT content) AS contents,
           min(audit_timestamp) AS first_audit, max(audit_timestamp) AS last_audit
    FROM versions
    GROUP BY ALL
    HAVING count(*) > 1
)
SELECT dataset, record_id, versions, len(contents) AS distinct_contents,
       coalesce(array_to_string(list_filter(names, lambda name, place: len(
           list_filter(contents, lambda content: content[place] IS DISTINCT FROM contents[1][place])
       ) > 0), ','), '') AS changed_fields,
       first_audit, last_audit
FROM repeated
