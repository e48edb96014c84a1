WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT doc_id, NULL AS item_id, text FROM documents
        UNION ALL
        SELECT NULL, coalesce(item_id::VARCHAR, ''), text FROM benchmark
    )
), windows AS (
    SELECT item_id, least(len(words), 10) AS width,
        unnest(list_transform(
            range(1, greatest(len(words) - 9, 1) + 1), lambda i: array_to_string(words[i:i + 9], ' ')
        )) AS phrase
    FROM texts WHERE item_id IS NOT NULL AND len(words) > 0
), places AS (
    SELECT row, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts WHERE item_id IS NULL
), ahead AS (
    SELECT row, place,
        list(word) OVER (PARTITION BY row ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM places
), phrases AS (
    SELECT row, place, array_to_string(words[1:width], ' ') AS phrase, width
    FROM ahead JOIN (SELECT DISTINCT width FROM windows) ON width <= len(words)
), hits AS (
    SELECT row, item_id, unnest(range(place, place + width)) AS place FROM phrases JOIN windows USING (phrase, width)
), found AS (
    SELECT row, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id)) AS items FROM hits GROUP BY row
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN found USING (row)
WHERE item_id IS NULL
