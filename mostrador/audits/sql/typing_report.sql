-- Missing, unreadable and readable values of each field that is not text.
WITH fields (dataset, field, kind) AS (
    VALUES ('clientes', 'customer_id', 'bigint'), ('clientes', 'fecha_registro', 'date'),
           ('clientes', 'audit_timestamp', 'timestamp'),
           ('productos', 'product_id', 'bigint'), ('productos', 'precio_unitario', 'price'),
           ('productos', 'stock_actual', 'int'), ('productos', 'audit_timestamp', 'timestamp'),
           ('pedidos', 'order_id', 'bigint'), ('pedidos', 'customer_id', 'bigint'), ('pedidos', 'fecha_pedido', 'date'),
           ('pedidos', 'total_pedido', 'price'), ('pedidos', 'audit_timestamp', 'timestamp'),
           ('detalle_pedidos', 'order_item_id', 'bigint'), ('detalle_pedidos', 'order_id', 'bigint'),
           ('detalle_pedidos', 'product_id', 'bigint'), ('detalle_pedidos', 'cantidad', 'int'),
           ('detalle_pedidos', 'precio_unitario', 'price'), ('detalle_pedidos', 'descuento', 'rate'),
           ('detalle_pedidos', 'audit_timestamp', 'timestamp')
),
cells AS (
    SELECT 'clientes' AS dataset, field, text
    FROM customer_records UNPIVOT INCLUDE NULLS (text FOR field IN (customer_id, fecha_registro, audit_timestamp))
    UNION ALL
    SELECT 'productos', field, text
    FROM product_records
    UNPIVOT INCLUDE NULLS (text FOR field IN (product_id, precio_unitario, stock_actual, audit_timestamp))
    UNION ALL
    SELECT 'pedidos', field, text
    FROM order_records
    UNPIVOT INCLUDE NULLS (text FOR field IN (order_id, customer_id, fecha_pedido, total_pedido, audit_timestamp))
    UNION ALL
    SELECT 'detalle_pedidos', field, text
    FROM line_records
    UNPIVOT INCLUDE NULLS (
        text FOR field IN (order_item_id, order_id, product_id, cantidad, precio_unitario, descuento, audit_timestamp)
    )
),
typed_cells AS (
    SELECT dataset, field, text, cells.field IS NOT NULL AS is_cell,
           CASE kind
               WHEN 'bigint' THEN TRY_CAST(regexp_extract(text, '^ *[+-]?\d+ *$') AS BIGINT)::VARCHAR
               WHEN 'int' THEN TRY_CAST(regexp_extract(text, '^ *[+-]?\d+ *$') AS INTEGER)::VARCHAR
               WHEN 'price' THEN TRY_CAST(regexp_extract(text, '^ *[+-]?[\d.]+ *$') AS DECIMAL(12, 2))::VARCHAR
               WHEN 'rate' THEN TRY_CAST(regexp_extract(text, '^ *[+-]?[\d.]+ *$') AS DECIMAL(5, 4))::VARCHAR
               WHEN 'date' THEN TRY_CAST(regexp_extract(text, '^ *\d{4}-\d\d-\d\d *$') AS DATE)::VARCHAR
               ELSE TRY_CAST(
                   regexp_extract(text, '^ *\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d *$') AS TIMESTAMP
               )::VARCHAR
           END AS value
    FROM fields LEFT JOIN cells USING (dataset, field)
)
SELECT dataset, field, count(*) FILTER (is_cell AND text IS NULL) AS missing,
       count(text) FILTER (value IS NULL) AS unreadable, count(value) AS readable,
       count(DISTINCT value) AS distinct_values, min(text) FILTER (value IS NULL) AS example
FROM typed_cells
GROUP BY dataset, field
