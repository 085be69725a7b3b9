WITH carried AS (
    SELECT DISTINCT source_id, lower(strip_accents(title)) AS title_key
    FROM recording_source
    JOIN recording USING (recording_id)
    JOIN song USING (song_id)
    WHERE title IS NOT NULL
)
SELECT *, titles_both / nullif(titles_a + titles_b - titles_both, 0) AS jaccard
FROM (
    SELECT a.source_id AS source_a, b.source_id AS source_b,
        (SELECT count(*) FROM carried WHERE source_id = a.source_id) AS titles_a,
        (SELECT count(*) FROM carried WHERE source_id = b.source_id) AS titles_b,
        (
            SELECT count(*) FROM carried one JOIN carried other USING (title_key)
            WHERE one.source_id = a.source_id AND other.source_id = b.source_id
        ) AS titles_both
    FROM music_service a
    JOIN music_service b ON a.source_id < b.source_id
)
