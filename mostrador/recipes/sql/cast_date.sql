-- Each spelling of an order day and the value that it is read as.
SELECT text, copies, TRY_CAST(regexp_extract(text, '^ *\d{4}-\d\d-\d\d *$') AS DATE) AS value
FROM (SELECT fecha_pedido AS text, count(*) AS copies FROM order_records GROUP BY ALL)
