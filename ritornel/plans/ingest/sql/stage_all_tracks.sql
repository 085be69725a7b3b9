SELECT source_id, source_song_id, title, composer_name,
    array_to_string(performers, '|') AS performers, recorded_date
FROM (${staged_tracks})
