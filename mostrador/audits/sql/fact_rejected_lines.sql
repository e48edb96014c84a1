-- The combinations that the fact drops, with the first thing each lacks.
SELECT order_item_id, order_id, product_id, customer_id, monto_total,
       CASE WHEN NOT has_order THEN 'no_order' WHEN customer_key IS NULL THEN 'no_customer'
            WHEN product_key IS NULL THEN 'no_product' WHEN date_key IS NULL THEN 'no_date' ELSE 'bad_amount'
       END AS reason
FROM combinations
WHERE NOT in_fact
