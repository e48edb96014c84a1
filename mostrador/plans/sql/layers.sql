-- Every layer of the model, on top of the *_records of each entity.
-- The distinct and clean rows carry the first delivery that brought them as lote.
typed_customers AS (
    SELECT * REPLACE (
        TRY_CAST(regexp_extract(customer_id, '^ *[+-]?\d+ *$') AS BIGINT) AS customer_id,
        TRY_CAST(regexp_extract(fecha_registro, '^ *\d{4}-\d\d-\d\d *$') AS DATE) AS fecha_registro,
        TRY_CAST(regexp_extract(audit_timestamp, '^ *\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d *$') AS TIMESTAMP)
            AS audit_timestamp
    )
    FROM customer_records
),
typed_products AS (
    SELECT * REPLACE (
        TRY_CAST(regexp_extract(product_id, '^ *[+-]?\d+ *$') AS BIGINT) AS product_id,
        TRY_CAST(regexp_extract(precio_unitario, '^ *[+-]?[\d.]+ *$') AS DECIMAL(12, 2)) AS precio_unitario,
        TRY_CAST(regexp_extract(stock_actual, '^ *[+-]?\d+ *$') AS INTEGER) AS stock_actual,
        TRY_CAST(regexp_extract(audit_timestamp, '^ *\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d *$') AS TIMESTAMP)
            AS audit_timestamp
    )
    FROM product_records
),
typed_orders AS (
    SELECT * REPLACE (
        TRY_CAST(regexp_extract(order_id, '^ *[+-]?\d+ *$') AS BIGINT) AS order_id,
        TRY_CAST(regexp_extract(customer_id, '^ *[+-]?\d+ *$') AS BIGINT) AS customer_id,
        TRY_CAST(regexp_extract(fecha_pedido, '^ *\d{4}-\d\d-\d\d *$') AS DATE) AS fecha_pedido,
        TRY_CAST(regexp_extract(total_pedido, '^ *[+-]?[\d.]+ *$') AS DECIMAL(12, 2)) AS total_pedido,
        TRY_CAST(regexp_extract(audit_timestamp, '^ *\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d *$') AS TIMESTAMP)
            AS audit_timestamp
    )
    FROM order_records
),
typed_lines AS (
    SELECT * REPLACE (
        TRY_CAST(regexp_extract(order_item_id, '^ *[+-]?\d+ *$') AS BIGINT) AS order_item_id,
        TRY_CAST(regexp_extract(order_id, '^ *[+-]?\d+ *$') AS BIGINT) AS order_id,
        TRY_CAST(regexp_extract(product_id, '^ *[+-]?\d+ *$') AS BIGINT) AS product_id,
        TRY_CAST(regexp_extract(cantidad, '^ *[+-]?\d+ *$') AS INTEGER) AS cantidad,
        TRY_CAST(regexp_extract(precio_unitario, '^ *[+-]?[\d.]+ *$') AS DECIMAL(12, 2)) AS precio_unitario,
        TRY_CAST(regexp_extract(descuento, '^ *[+-]?[\d.]+ *$') AS DECIMAL(5, 4)) AS descuento,
        TRY_CAST(regexp_extract(audit_timestamp, '^ *\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d *$') AS TIMESTAMP)
            AS audit_timestamp
    )
    FROM line_records
),
judged_customers AS (
    SELECT *,
           customer_id IS NOT NULL AS has_id,
           regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}') IS TRUE AS has_email,
           (segmento IN ('Retail', 'Premium')) IS TRUE AS has_segment,
           has_id AND has_segment AS is_clean
    FROM typed_customers
),
judged_products AS (
    SELECT *,
           product_id IS NOT NULL AS has_id,
           (precio_unitario > 0) IS TRUE AS has_price,
           (stock_actual >= 0) IS TRUE AS has_stock,
           has_id AND has_price AS is_clean
    FROM typed_products
),
judged_orders AS (
    SELECT *,
           order_id IS NOT NULL AS has_id,
           (estado_pedido IN ('completado', 'en_proceso', 'cancelado')) IS TRUE AS has_status,
           (total_pedido >= 0) IS TRUE AS has_total,
           has_id AND has_status AS is_clean
    FROM typed_orders
),
judged_lines AS (
    SELECT *,
           order_item_id IS NOT NULL AS has_id,
           (cantidad > 0) IS TRUE AS has_quantity,
           order_id IS NOT NULL AND product_id IS NOT NULL AS has_keys,
           has_id AND has_quantity AND has_keys AS is_clean
    FROM typed_lines
),
distinct_customers AS (
    SELECT customer_id, nombre, apellido, email, ciudad, pais, fecha_registro, segmento, audit_timestamp,
           has_id, has_email, has_segment, is_clean, min(lote) AS lote
    FROM judged_customers
    GROUP BY ALL
),
distinct_products AS (
    SELECT product_id, nombre_producto, categoria, subcategoria, precio_unitario, proveedor, stock_actual,
           audit_timestamp, has_id, has_price, has_stock, is_clean, min(lote) AS lote
    FROM judged_products
    GROUP BY ALL
),
distinct_orders AS (
    SELECT order_id, customer_id, fecha_pedido, canal_venta, estado_pedido, total_pedido, audit_timestamp,
           has_id, has_status, has_total, is_clean, min(lote) AS lote
    FROM judged_orders
    GROUP BY ALL
),
distinct_lines AS (
    SELECT order_item_id, order_id, product_id, cantidad, precio_unitario, descuento, audit_timestamp,
           has_id, has_quantity, has_keys, is_clean, min(lote) AS lote
    FROM judged_lines
    GROUP BY ALL
),
clean_customers AS (SELECT * EXCLUDE (has_id, has_email, has_segment, is_clean) FROM distinct_customers WHERE is_clean),
clean_products AS (SELECT * EXCLUDE (has_id, has_price, has_stock, is_clean) FROM distinct_products WHERE is_clean),
clean_orders AS (SELECT * EXCLUDE (has_id, has_status, has_total, is_clean) FROM distinct_orders WHERE is_clean),
clean_lines AS (
    SELECT * EXCLUDE (has_id, has_quantity, has_keys, is_clean),
           CAST(round(CAST(precio_unitario AS DECIMAL(30, 2)) * cantidad * (1 - descuento), 2) AS DECIMAL(27, 2))
               AS monto_total
    FROM distinct_lines
    WHERE is_clean
),
current_customers AS (
    SELECT *
    FROM clean_customers
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY audit_timestamp DESC, nombre DESC, apellido DESC, email DESC, ciudad DESC, pais DESC,
                 fecha_registro DESC, segmento DESC
    ) = 1
),
current_products AS (
    SELECT *
    FROM clean_products
    QUALIFY row_number() OVER (
        PARTITION BY product_id
        ORDER BY audit_timestamp DESC, nombre_producto DESC, categoria DESC, subcategoria DESC,
                 precio_unitario DESC, proveedor DESC, stock_actual DESC
    ) = 1
),
current_orders AS (
    SELECT *
    FROM clean_orders
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY audit_timestamp DESC, customer_id DESC, fecha_pedido DESC, canal_venta DESC,
                 estado_pedido DESC, total_pedido DESC
    ) = 1
),
current_lines AS (
    SELECT *
    FROM clean_lines
    QUALIFY row_number() OVER (
        PARTITION BY order_item_id
        ORDER BY audit_timestamp DESC, order_id DESC, product_id DESC, cantidad DESC,
                 precio_unitario DESC, descuento DESC
    ) = 1
),
calendar AS (
    SELECT CAST(unnest(generate_series(min(fecha_pedido), max(fecha_pedido), INTERVAL 1 DAY)) AS DATE) AS fecha
    FROM clean_orders
),
combinations AS (
    SELECT line.*, header.order_id IS NOT NULL AS has_order, header.customer_id, header.canal_venta,
           header.estado_pedido, CAST(strftime(header.fecha_pedido, '%Y%m%d') AS INTEGER) AS date_key,
           buyer.customer_id AS customer_key, product.product_id AS product_key,
           greatest(line.lote, header.lote, buyer.lote, product.lote) AS complete_since,
           (customer_key IS NOT NULL AND product_key IS NOT NULL AND date_key IS NOT NULL AND monto_total >= 0)
               IS TRUE AS in_fact
    FROM clean_lines AS line
    LEFT JOIN clean_orders AS header ON header.order_id = line.order_id
    LEFT JOIN clean_customers AS buyer ON buyer.customer_id = header.customer_id
    LEFT JOIN clean_products AS product ON product.product_id = line.product_id
),
fact AS (
    SELECT order_item_id, order_id, canal_venta, estado_pedido, customer_key, product_key, date_key,
           cantidad, precio_unitario, descuento, monto_total
    FROM combinations
    WHERE in_fact
),
sales AS (
    SELECT line.order_item_id, line.order_id, header.canal_venta, header.estado_pedido,
           buyer.customer_id AS customer_key, product.product_id AS product_key, header.fecha_pedido AS fecha,
           CAST(year(fecha) AS INTEGER) AS anio, CAST(quarter(fecha) AS INTEGER) AS trimestre,
           CAST(month(fecha) AS INTEGER) AS mes, line.cantidad, line.precio_unitario, line.descuento,
           line.monto_total, buyer.segmento, buyer.pais, buyer.ciudad, product.nombre_producto, product.categoria,
           product.subcategoria, product.proveedor, product.precio_unitario AS precio_lista
    FROM current_lines AS line
    JOIN current_orders AS header ON header.order_id = line.order_id
    JOIN current_customers AS buyer ON buyer.customer_id = header.customer_id
    JOIN current_products AS product ON product.product_id = line.product_id
    WHERE header.fecha_pedido IS NOT NULL AND line.monto_total >= 0
),
baskets AS (SELECT DISTINCT order_id, product_key FROM sales),
deliveries AS (
    SELECT lote FROM customer_records
    UNION SELECT lote FROM product_records
    UNION SELECT lote FROM order_records
    UNION SELECT lote FROM line_records
)
