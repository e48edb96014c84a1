-- Each spelling of an audit time and the value that it is read as.
SELECT text, copies,
       TRY_CAST(regexp_extract(text, '^ *\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d *$') AS TIMESTAMP) AS value
FROM (SELECT audit_timestamp AS text, count(*) AS copies FROM order_records GROUP BY ALL)
