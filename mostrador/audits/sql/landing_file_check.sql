-- The status, record counts and original of each archived file.
WITH headers (entidad, header) AS (
    VALUES ('clientes', 'customer_id,nombre,apellido,email,ciudad,pais,fecha_registro,segmento,audit_timestamp'),
           ('productos', 'product_id,nombre_producto,categoria,subcategoria,precio_unitario,proveedor,stock_actual,'
                         || 'audit_timestamp'),
           ('pedidos', NULL),
           ('detalle_pedidos', NULL)
),
csv_files AS (
    SELECT archivo_id, count(*) AS csv_count, count(*) FILTER (len(fields) != len(string_split(header, ','))) AS ragged
    FROM csv_records JOIN headers USING (entidad)
    GROUP BY archivo_id
),
files AS (
    SELECT *, NOT regexp_matches(contenido, '\S') AS is_blank,
           CASE WHEN header IS NULL AND json_valid(contenido) THEN contenido END AS document,
           CASE WHEN header IS NOT NULL THEN coalesce(csv_count, 0)
                WHEN is_blank THEN 0
                WHEN json_type(document) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(document, '$[*]'))
                    THEN CAST(json_array_length(document) AS BIGINT)
           END AS records
    FROM archivos
    JOIN headers USING (entidad)
    LEFT JOIN csv_files USING (archivo_id)
    LEFT JOIN (SELECT archivo_id, line AS first_line FROM csv_lines WHERE line_number = 1) USING (archivo_id)
)
SELECT archivo_id, entidad,
       CASE WHEN is_blank THEN 'empty' WHEN first_line != header THEN 'bad_header' WHEN records IS NULL THEN 'bad_json'
            WHEN records = 0 THEN 'no_records' ELSE 'ok' END AS status,
       records, CASE WHEN header IS NOT NULL THEN coalesce(ragged, 0) END AS ragged_records,
       nullif(min(archivo_id) OVER (PARTITION BY entidad, contenido), archivo_id) AS copy_of
FROM files
