SELECT c.recording_id, coalesce(f.kept_id, c.performer_id) AS performer_id, p.performer_name,
    count(*) AS num_credits
FROM recording_performer c
LEFT JOIN (${performer_survivors}) f ON f.performer_id = c.performer_id
LEFT JOIN performer p ON p.performer_id = f.kept_id
GROUP BY ALL
