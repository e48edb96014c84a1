-- New and repeated order lines per delivery.
SELECT lote, rows_in, coalesce(first_seen, 0) AS rows_new, rows_in - rows_new AS rows_repeated,
       CAST(sum(coalesce(first_seen, 0)) OVER (ORDER BY lote) AS BIGINT) AS rows_total
FROM (SELECT lote, count(*) AS rows_in FROM line_records GROUP BY lote)
LEFT JOIN (SELECT lote, count(*) AS first_seen FROM distinct_lines GROUP BY lote) USING (lote)
