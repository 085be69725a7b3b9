SELECT c.recording_id, list(p.performer_name ORDER BY p.performer_name) AS names
FROM recording_performer c
JOIN performer p ON p.performer_id = c.performer_id
GROUP BY ALL
