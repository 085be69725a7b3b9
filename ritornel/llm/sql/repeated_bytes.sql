-- Texts are written in hex, so that a byte is two characters.
WITH texts AS (
    SELECT doc_id, hex(encode(coalesce(text, ''))) AS digits FROM documents
),
listed AS (
    SELECT doc_id, regexp_extract_all(digits, '..') AS bytes FROM texts
),
bytes AS (
    SELECT doc_id, unnest(bytes) AS byte, unnest(range(len(bytes))) AS place FROM listed
),
windows AS (
    SELECT *, string_agg(byte, '') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 99 FOLLOWING
    ) AS content
    FROM bytes
),
judged AS (
    SELECT doc_id, place, byte, length(content) = 200
        AND row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1 AS is_repeat
    FROM windows
),
covered AS (
    SELECT *,
        bool_or(is_repeat) OVER (own ROWS 99 PRECEDING) AS is_removed,
        bool_or(is_repeat) OVER (own ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING) AS follows_removed
    FROM judged
    WINDOW own AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id,
    count(place) AS n_bytes,
    count(*) FILTER (is_removed) AS n_removed,
    count(*) FILTER (is_removed AND follows_removed IS NOT TRUE) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT is_removed), '')))
        AS kept_sha256
FROM texts LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
