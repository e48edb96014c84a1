-- The pairs of products that share at least five orders.
WITH items AS (SELECT *, count(*) OVER (PARTITION BY product_key) AS orders FROM baskets)
SELECT a.product_key AS product_a, b.product_key AS product_b, count(*) AS together,
       together / a.orders AS confidence_ab, together / b.orders AS confidence_ba,
       together * (SELECT count(DISTINCT order_id) FROM baskets) / (a.orders * b.orders) AS lift
FROM items AS a JOIN items AS b ON a.order_id = b.order_id AND a.product_key < b.product_key
GROUP BY a.product_key, b.product_key, a.orders, b.orders
HAVING together >= 5
