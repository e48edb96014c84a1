-- The customer files with records, and their records, per delivery.
SELECT lote, count(DISTINCT records.archivo_id) AS files_with_records, count(records.archivo_id) AS records
FROM (SELECT DISTINCT lote FROM archivos WHERE entidad = 'clientes') LEFT JOIN customer_records AS records USING (lote)
GROUP BY lote
