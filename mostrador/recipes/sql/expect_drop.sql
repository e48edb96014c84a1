-- The typed customers that pass the drop rules, repeats included, each with the counts over all that were checked.
SELECT customer_id, nombre, apellido, email, ciudad, pais, fecha_registro, segmento, audit_timestamp,
       count(*) OVER () AS rows_checked,
       count(*) FILTER (NOT has_id) OVER () AS failed_pk_customer_id_no_nulo,
       count(*) FILTER (NOT has_segment) OVER () AS failed_segmento_permitido
FROM judged_customers
QUALIFY is_clean
