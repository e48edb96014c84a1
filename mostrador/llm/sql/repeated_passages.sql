WITH texts AS (
    SELECT row_number() OVER () AS row, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS MATERIALIZED (
    SELECT row, doc_id, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS place, len(words) AS n_words
    FROM texts
    UNION ALL
    SELECT row, doc_id, NULL, NULL, 0 FROM texts WHERE len(words) = 0
), windows AS (
    SELECT *, CASE WHEN place + 34 <= n_words THEN
        md5(string_agg(word, ' ') OVER (PARTITION BY row ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING))
    END AS phrase
    FROM places
), starts AS (
    SELECT *, phrase IS NOT NULL AND count(*) OVER (PARTITION BY phrase) > 1 AS repeats FROM windows
), judged AS (
    SELECT *,
        bool_or(repeats) OVER (PARTITION BY row ORDER BY place ROWS BETWEEN 34 PRECEDING AND CURRENT ROW) AS removed
    FROM starts
)
SELECT doc_id, n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM judged
GROUP BY row, doc_id, n_words
