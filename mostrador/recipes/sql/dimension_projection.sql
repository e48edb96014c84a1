-- The place of each clean version of a customer.
SELECT customer_id AS customer_key, customer_id, ciudad, pais FROM clean_customers
