-- The raw lines by the keys they have.
SELECT has_id, has_keys, count(*) AS raw_rows FROM judged_lines GROUP BY ALL
