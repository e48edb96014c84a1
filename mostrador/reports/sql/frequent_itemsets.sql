-- The sets of two to four products in at least twenty orders, each grown from a smaller frequent set.
WITH pairs AS (
    SELECT order_id, [a.product_key, b.product_key] AS items, count(*) OVER (PARTITION BY items) AS holders
    FROM baskets AS a JOIN baskets AS b USING (order_id)
    WHERE a.product_key < b.product_key
    QUALIFY holders >= 20
),
triples AS (
    SELECT order_id, list_append(pairs.items, product_key) AS grown, count(*) OVER (PARTITION BY grown) AS held_by
    FROM pairs JOIN baskets USING (order_id)
    WHERE pairs.items[-1] < product_key
    QUALIFY held_by >= 20
),
sets AS (
    SELECT items FROM pairs
    UNION ALL SELECT grown FROM triples
    UNION ALL
    SELECT list_append(grown, product_key) FROM triples JOIN baskets USING (order_id) WHERE grown[-1] < product_key
)
SELECT array_to_string(items, ',') AS products, CAST(len(items) AS INTEGER) AS set_size, count(*) AS baskets,
       count(*) / (SELECT count(DISTINCT order_id) FROM sales) AS support
FROM sets
GROUP BY items
HAVING count(*) >= 20
