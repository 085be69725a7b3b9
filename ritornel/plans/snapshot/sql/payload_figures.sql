WITH payloads AS (
    SELECT DISTINCT payload_id, source_id, source_song_id, fetched_at,
        CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body::JSON END
            AS document
    FROM popularity_payload
), fields (source_id, pop_measure_type_id, path) AS (
    VALUES (1, 1, '$.rank'), (2, 2, '$.popularity'), (3, 3, '$.track.playcount'),
        (3, 4, '$.track.listeners'), (4, 5, '$.popularity')
), figures AS (
    SELECT *,
        CASE WHEN regexp_full_match(document ->> path, '-?[0-9]+')
            THEN try_cast(document ->> path AS BIGINT)
        END AS value,
        value IS NULL AND json_type(document, path) IS DISTINCT FROM 'NULL' AS is_bad
    FROM payloads JOIN fields USING (source_id)
)
SELECT payload_id, source_id, source_song_id, fetched_at,
    pop_measure_type_id::BIGINT AS pop_measure_type_id, value,
    CASE
        WHEN document IS NULL THEN 'malformed'
        WHEN (document ->> '$.error') IS NOT NULL THEN 'error_body'
        WHEN bool_or(is_bad) OVER (PARTITION BY payload_id) THEN 'bad_field'
    END AS reason
FROM figures
