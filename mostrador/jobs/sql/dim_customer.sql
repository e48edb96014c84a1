-- One row per clean version of a customer.
SELECT customer_id AS customer_key, * EXCLUDE (audit_timestamp, lote) FROM clean_customers
