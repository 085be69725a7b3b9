SELECT m.popularity_measure_id, m.pop_measure_type_id, m.recording_id, s.title, c.composer_name,
    p.performers, r.recorded_date, m.date::DATE AS pop_date, v.name AS service_name,
    t.type_name AS measure_type, m.value
FROM popularity_measure m
JOIN pop_measure_type t ON t.pop_measure_type_id = m.pop_measure_type_id
JOIN music_service v ON v.source_id = t.source_id
JOIN recording r ON r.recording_id = m.recording_id
JOIN song s ON s.song_id = r.song_id
JOIN composer c ON c.composer_id = s.composer_id
JOIN (
    SELECT recording_id, array_to_string(names, ', ') AS performers FROM (${performer_names})
) p ON p.recording_id = m.recording_id
