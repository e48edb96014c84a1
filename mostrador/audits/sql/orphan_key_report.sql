-- The referenced ids that no clean parent has.
WITH children AS (
    SELECT 'order_customer' AS relation, customer_id AS missing_id, lote FROM clean_orders
    UNION ALL SELECT 'line_order', order_id, lote FROM clean_lines
    UNION ALL SELECT 'line_product', product_id, lote FROM clean_lines
),
parents AS (
    SELECT 'order_customer' AS relation, customer_id AS missing_id, bool_or(is_clean) AS is_clean
    FROM judged_customers GROUP BY ALL
    UNION ALL SELECT 'line_order', order_id, bool_or(is_clean) FROM judged_orders GROUP BY ALL
    UNION ALL SELECT 'line_product', product_id, bool_or(is_clean) FROM judged_products GROUP BY ALL
)
SELECT relation, missing_id, count(*) AS child_rows, if(is_clean IS NULL, 'absent', 'dropped') AS cause,
       min(lote) AS first_lote
FROM children LEFT JOIN parents USING (relation, missing_id)
WHERE missing_id IS NOT NULL AND is_clean IS NOT TRUE
GROUP BY ALL
