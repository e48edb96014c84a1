-- The outcome of each update of the order lines when nothing is repaired.
WITH updates AS (
    SELECT lote, bool_and(bool_and(has_keys)) OVER (ORDER BY lote) AS is_committed FROM judged_lines GROUP BY lote
)
SELECT lote, if(is_committed, 'committed', 'failed') AS status, if(is_committed, NULL, 'fks_no_nulas') AS failed_rule,
       (
           SELECT count(*)
           FROM clean_lines
           WHERE clean_lines.lote <= updates.lote AND clean_lines.lote IN (SELECT lote FROM updates WHERE is_committed)
       ) AS silver_rows
FROM updates
