SELECT m.pop_measure_type_id, s.title, m.value AS popularity_value, v.name AS source, m.date
FROM song s
JOIN recording r ON r.song_id = s.song_id
JOIN popularity_measure m ON m.recording_id = r.recording_id
JOIN pop_measure_type t ON t.pop_measure_type_id = m.pop_measure_type_id
JOIN music_service v ON v.source_id = t.source_id
WHERE lower(strip_accents(s.title)) IN (
    'frostbell carol',
    'lantern vigil of orvale',
    'wintermere: no. 4. "the snow listens"',
    'elegie de mirevaux',
    'waltz of the tin heron'
)
