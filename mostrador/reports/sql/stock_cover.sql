-- The days that each product's stock lasts at the rate of the last ninety days.
SELECT product_id AS product_key, product.proveedor, stock_actual,
       CAST(coalesce(sum(cantidad) FILTER (fecha > (SELECT max(fecha) FROM sales) - 90), 0) AS BIGINT) AS units_90d,
       max(fecha) AS last_sold,
       CAST(if(stock_actual < 0, 0, stock_actual) AS DOUBLE) * 90 / nullif(units_90d, 0) AS cover_days
FROM current_products AS product LEFT JOIN sales ON sales.product_key = product_id
GROUP BY product_id, product.proveedor, stock_actual
