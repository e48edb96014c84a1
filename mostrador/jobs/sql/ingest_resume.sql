-- The files and records of each entity and delivery.
WITH records AS (
    SELECT entidad, lote FROM csv_records
    UNION ALL SELECT entidad, lote FROM json_records
)
SELECT entidad, lote, files, coalesce(added, 0) AS rows_added,
       CAST(sum(coalesce(added, 0)) OVER (PARTITION BY entidad ORDER BY lote) AS BIGINT) AS rows_total
FROM (SELECT entidad, lote, count(*) AS files FROM archivos GROUP BY ALL)
LEFT JOIN (SELECT entidad, lote, count(*) AS added FROM records GROUP BY ALL) USING (entidad, lote)
WHERE entidad IN ('clientes', 'productos', 'pedidos', 'detalle_pedidos')
