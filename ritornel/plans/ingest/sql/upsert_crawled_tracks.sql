SELECT source_id, source_song_id, num_staged,
    if(known_recording_id IS NULL, 'inserted', 'known') AS action, known_recording_id,
    coalesce(
        known_recording_id,
        (${last_recording_id})
            + row_number() OVER (PARTITION BY known_recording_id ORDER BY source_id, source_song_id)
    ) AS recording_id
FROM (SELECT source_id, source_song_id, count(*) AS num_staged FROM (${staged_tracks}) GROUP BY ALL)
LEFT JOIN (
    SELECT source_id, source_song_id, min(recording_id) AS known_recording_id
    FROM recording_source JOIN recording USING (recording_id)
    GROUP BY ALL
) USING (source_id, source_song_id)
