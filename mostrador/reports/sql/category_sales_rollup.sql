-- Sales at each level of the product hierarchy. A parent's sales are the sum over its children.
WITH levels AS (
    SELECT CAST(3 - bit_count(grouping(categoria, subcategoria, proveedor)) AS INTEGER) AS level, categoria,
           subcategoria, proveedor, CAST(sum(cantidad) AS BIGINT) AS unidades,
           CAST(sum(monto_total) AS DECIMAL(37, 2)) AS ventas, count(DISTINCT product_key) AS productos
    FROM sales
    GROUP BY ROLLUP (categoria, subcategoria, proveedor)
    HAVING count(*) > 0
)
SELECT *, CASE WHEN level > 0 THEN ventas / nullif(sum(ventas) OVER siblings, 0) END AS parent_share
FROM levels
WINDOW siblings AS (PARTITION BY level, if(level > 1, categoria, NULL), if(level > 2, subcategoria, NULL))
