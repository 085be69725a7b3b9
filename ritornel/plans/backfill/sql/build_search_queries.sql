SELECT song_id, recording_id, query,
    query IN (SELECT query FROM search_response WHERE tracks IS NOT NULL) AS answered
FROM (
    SELECT song_id, recording_id,
        concat('track:', title, ' artist:' || array_to_string(names, ' ')) AS query
    FROM song
    JOIN recording USING (song_id)
    LEFT JOIN (${performer_names}) USING (recording_id)
    WHERE composer_id IS NULL AND title IS NOT NULL
)
