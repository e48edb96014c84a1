-- The records of each product file, all of which have a load time.
SELECT archivo_id, count(*) AS records, count(*) AS stamped_records FROM product_records GROUP BY archivo_id
