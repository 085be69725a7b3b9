SELECT r.recording_id, r.song_id, 'composer' AS entity, c.composer_id AS entity_id,
    c.composer_name AS entity_name, r.song_id AS work_id
FROM recording r
JOIN song s ON s.song_id = r.song_id
JOIN composer c ON c.composer_id = s.composer_id
UNION ALL
SELECT r.recording_id, r.song_id, 'performer', p.performer_id, p.performer_name, r.recording_id
FROM recording r
JOIN recording_performer c ON c.recording_id = r.recording_id
JOIN performer p ON p.performer_id = c.performer_id
