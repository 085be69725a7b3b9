SELECT (${last_recording_id})
        + row_number() OVER (ORDER BY source_song_id, request_key, title NULLS FIRST, performers)
        AS recording_id,
    source_song_id, title, performers[1] AS performer_name
FROM (${staged_tracks})
WHERE kind = 'tag_page'
