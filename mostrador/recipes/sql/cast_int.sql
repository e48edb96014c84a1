-- Each spelling of a quantity and the value that it is read as.
SELECT text, copies, TRY_CAST(regexp_extract(text, '^ *[+-]?\d+ *$') AS INTEGER) AS value
FROM (SELECT cantidad AS text, count(*) AS copies FROM line_records GROUP BY ALL)
