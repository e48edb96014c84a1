-- The raw products by the signs of their price and stock.
SELECT precio_unitario > 0 AS has_price, stock_actual >= 0 AS has_stock, count(*) AS raw_rows
FROM typed_products
GROUP BY ALL
