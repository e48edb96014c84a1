-- Each clean order with the keys of its customer.
SELECT order_id, header.customer_id, buyer.customer_id AS customer_key
FROM clean_orders AS header LEFT JOIN clean_customers AS buyer ON buyer.customer_id = header.customer_id
