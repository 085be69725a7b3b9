WITH texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
),
windows AS (
    SELECT doc_id, place,
        word || ' ' || lead(word) OVER onward AS two_words,
        two_words || ' ' || lead(word, 2) OVER onward AS three_words
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
),
places AS (
    SELECT doc_id, place, CASE
        WHEN two_words = 'mit license' THEN 'mit'
        WHEN two_words = 'apache license' THEN 'apache'
        WHEN three_words = 'general public license' THEN 'gpl'
    END AS label
    FROM windows
    WHERE label IS NOT NULL
)
SELECT doc_id, n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN places USING (doc_id)
GROUP BY doc_id, n_words
