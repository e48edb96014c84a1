-- Each spelling of a price and the value that it is read as.
SELECT text, copies, TRY_CAST(regexp_extract(text, '^ *[+-]?[\d.]+ *$') AS DECIMAL(12, 2)) AS value
FROM (SELECT precio_unitario AS text, count(*) AS copies FROM line_records GROUP BY ALL)
