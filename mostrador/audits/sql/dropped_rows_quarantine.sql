-- Each distinct typed row that breaks a drop or fail rule.
WITH rejected AS (
    SELECT 'clientes' AS dataset, customer_id AS record_id, audit_timestamp, _source_file,
           concat_ws(',', if(has_id, NULL, 'pk_customer_id_no_nulo'), if(has_segment, NULL, 'segmento_permitido'))
               AS broken_rules,
           to_json(row(nombre, apellido, email, ciudad, pais, fecha_registro, segmento)) AS content
    FROM judged_customers
    WHERE NOT is_clean
    UNION ALL
    SELECT 'productos', product_id, audit_timestamp, _source_file,
           concat_ws(',', if(has_id, NULL, 'pk_product_id_no_nulo'), if(has_price, NULL, 'precio_mayor_a_cero')),
           to_json(row(nombre_producto, categoria, subcategoria, precio_unitario, proveedor, stock_actual))
    FROM judged_products
    WHERE NOT is_clean
    UNION ALL
    SELECT 'pedidos', order_id, audit_timestamp, _source_file,
           concat_ws(',', if(has_status, NULL, 'estado_pedido_permitido'), if(has_id, NULL, 'pk_order_id_no_nulo')),
           to_json(row(customer_id, fecha_pedido, canal_venta, estado_pedido, total_pedido))
    FROM judged_orders
    WHERE NOT is_clean
    UNION ALL
    SELECT 'detalle_pedidos', order_item_id, audit_timestamp, _source_file,
           concat_ws(',', if(has_quantity, NULL, 'cantidad_mayor_a_cero'), if(has_keys, NULL, 'fks_no_nulas'),
                     if(has_id, NULL, 'pk_order_item_id_no_nulo')),
           to_json(row(order_id, product_id, cantidad, precio_unitario, descuento))
    FROM judged_lines
    WHERE NOT is_clean
)
SELECT dataset, record_id, audit_timestamp, broken_rules, count(*) AS copies, min(_source_file) AS source_file
FROM rejected
GROUP BY dataset, record_id, audit_timestamp, broken_rules, content
