-- The pairs of products in at least ten orders each whose Jaccard similarity is at least a fifth.
WITH items AS (SELECT *, count(*) OVER (PARTITION BY product_key) AS orders FROM baskets QUALIFY orders >= 10)
SELECT a.product_key AS product_a, b.product_key AS product_b, count(*) AS shared_orders,
       shared_orders / (a.orders + b.orders - shared_orders) AS jaccard
FROM items AS a JOIN items AS b ON a.order_id = b.order_id AND a.product_key < b.product_key
GROUP BY a.product_key, b.product_key, a.orders, b.orders
HAVING 5 * shared_orders >= a.orders + b.orders - shared_orders
