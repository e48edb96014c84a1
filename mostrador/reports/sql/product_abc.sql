-- Products ranked by sales and classed by the share that comes before them.
SELECT product_key, position, ventas, so_far / nullif(overall, 0) AS cumulative_share,
       CASE WHEN (so_far - ventas) * 100 < overall * 80 THEN 'A' WHEN (so_far - ventas) * 100 < overall * 95 THEN 'B'
            ELSE 'C' END AS abc
FROM (
    SELECT *, row_number() OVER ranking AS position, sum(ventas) OVER ranking AS so_far, sum(ventas) OVER () AS overall
    FROM (SELECT product_key, CAST(sum(monto_total) AS DECIMAL(37, 2)) AS ventas FROM sales GROUP BY product_key)
    WINDOW ranking AS (ORDER BY ventas DESC, product_key)
)
