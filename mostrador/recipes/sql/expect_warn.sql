-- All distinct products, marked if their stock is missing or negative, each with the counts over all of them.
SELECT * EXCLUDE (has_id, has_price, has_stock, is_clean, lote), NOT has_stock AS is_warned,
       count(*) OVER () AS rows_checked, count(*) FILTER (NOT has_stock) OVER () AS failed_stock_no_negativo
FROM distinct_products
