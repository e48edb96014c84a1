-- Passed and failed distinct lines per rule.
SELECT rule, severity, passed, checked - passed AS failed
FROM (
    SELECT count(*) AS checked, unnest(['pk_order_item_id_no_nulo', 'cantidad_mayor_a_cero', 'fks_no_nulas']) AS rule,
           unnest(['drop', 'drop', 'fail']) AS severity,
           unnest([count(*) FILTER (has_id), count(*) FILTER (has_quantity), count(*) FILTER (has_keys)]) AS passed
    FROM distinct_lines
)
