-- Each product's sales against the list price in force on their day.
WITH prices AS (
    SELECT product_id AS product_key, CAST(audit_timestamp AS DATE) AS fecha, precio_unitario AS listed
    FROM clean_products
    WHERE audit_timestamp IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id, CAST(audit_timestamp AS DATE)
        ORDER BY audit_timestamp DESC, nombre_producto DESC, categoria DESC, subcategoria DESC, precio_unitario DESC
    ) = 1
)
SELECT product_key, count(*) AS sale_count, count(*) - count(listed) AS unlisted,
       count(*) FILTER (precio_unitario < listed) AS below_list,
       count(*) FILTER (precio_unitario > listed) AS above_list,
       CAST(coalesce(sum(cantidad * CAST(precio_unitario - listed AS DECIMAL(26, 2))), 0) AS DECIMAL(37, 2))
           AS price_gap
FROM sales ASOF LEFT JOIN prices USING (product_key, fecha)
GROUP BY product_key
