SELECT * FROM (
    SELECT recording_id, source_id, source_song_id, payload_id,
        CASE
            WHEN source_id NOT BETWEEN 1 AND 4 THEN 'unknown_service'
            WHEN payload_id IS NULL THEN 'no_payload'
            ELSE reason
        END AS reason
    FROM recording_source
    LEFT JOIN (
        SELECT DISTINCT payload_id, source_id, source_song_id, reason FROM (${payload_figures})
    ) USING (source_id, source_song_id)
)
WHERE reason IS NOT NULL
