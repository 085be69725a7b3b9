WITH credits AS (
    SELECT DISTINCT * FROM recording_performer
    SEMI JOIN recording USING (recording_id)
    SEMI JOIN performer USING (performer_id)
)
SELECT own.performer_id, other.performer_id AS partner_id, count(*) AS weight
FROM credits own
JOIN credits other ON other.recording_id = own.recording_id
WHERE other.performer_id <> own.performer_id
GROUP BY ALL
