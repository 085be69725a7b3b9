WITH casts AS (
    SELECT song_id, recording_id, list(DISTINCT performer_id) AS members
    FROM recording
    JOIN recording_performer USING (recording_id)
    JOIN performer USING (performer_id)
    WHERE recording_id IN (SELECT recording_id FROM recording_source)
    GROUP BY ALL
), targets AS (
    SELECT own.recording_id,
        first(other.recording_id ORDER BY len(other.members) DESC, other.recording_id) AS kept_id
    FROM casts own
    JOIN casts other ON other.song_id = own.song_id AND list_has_all(other.members, own.members)
    GROUP BY ALL
)
SELECT recording_id, coalesce(kept_id, recording_id) AS kept_id
FROM recording LEFT JOIN targets USING (recording_id)
