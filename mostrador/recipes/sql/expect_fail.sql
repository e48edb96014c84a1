-- The rule that aborts a write of all lines, or else the rows it stores.
SELECT CASE WHEN bool_or(NOT has_keys) THEN 'fks_no_nulas' END AS failed_rule,
       if(failed_rule IS NULL, count(*) FILTER (is_clean), 0) AS rows_written
FROM judged_lines
