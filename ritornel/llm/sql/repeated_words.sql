WITH windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
    ) AS content
    FROM (${document_words})
),
judged AS (
    SELECT doc_id, place, word,
        place + 13 <= num_words AND doc_id > min(doc_id) OVER (PARTITION BY content) AS is_repeat
    FROM windows
),
covered AS (
    SELECT *, bool_or(is_repeat) OVER (
        PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING
    ) AS is_removed
    FROM judged
)
SELECT doc_id,
    count(place) AS n_words,
    count(*) FILTER (is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), ''))
        AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
