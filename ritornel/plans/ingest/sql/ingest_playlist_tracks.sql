SELECT (${last_recording_id}) + row_number() OVER (ORDER BY source_song_id) AS recording_id,
    source_song_id, title, composer_name, array_to_string(list_sort(performers), '|') AS performers,
    recorded_date, date_precision
FROM (${described_tracks}) track
WHERE kind = 'playlist_track' AND source_song_id = request_key AND len(track.performers) > 0
    AND request_key IN (
        SELECT unnest(document ->> '$.items[*].track.id')
        FROM (${newest_responses})
        WHERE kind = 'playlist_page'
    )
