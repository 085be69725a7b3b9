SELECT r.recording_id, c.composer_id, c.composer_name, s.title,
    strftime(r.recorded_date, '%Y-%m-%-d') AS recorded_text,
    array_to_string(p.names, ', ') AS performers,
    (SELECT count(DISTINCT source_id) FROM recording_source l WHERE l.recording_id = r.recording_id)
        AS num_services
FROM composer c
JOIN song s ON s.composer_id = c.composer_id
JOIN recording r ON r.song_id = s.song_id
LEFT JOIN (${performer_names}) p ON p.recording_id = r.recording_id
WHERE lower(strip_accents(c.composer_name)) = 'ondrevan tarmolek'
