SELECT (${last_recording_id}) + row_number() OVER (ORDER BY source_song_id, request_key)
        AS recording_id,
    source_song_id, title, coalesce(array_to_string(list_sort(performers), '|'), '') AS performers,
    recorded_date
FROM (${described_tracks})
WHERE kind = 'list_track' AND source_song_id IS NOT NULL
