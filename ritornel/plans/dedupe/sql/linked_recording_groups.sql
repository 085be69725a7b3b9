WITH RECURSIVE links AS (
    SELECT DISTINCT * FROM recording_source SEMI JOIN recording USING (recording_id)
), edges AS (
    SELECT DISTINCT one.recording_id AS a, other.recording_id AS b
    FROM links one JOIN links other USING (source_id, source_song_id)
), reach (recording_id, reached) AS (
    SELECT recording_id, recording_id FROM recording
    UNION
    SELECT recording_id, b FROM reach JOIN edges ON a = reached
)
SELECT recording_id, group_id, count(*) OVER whole_group AS group_size,
    count(DISTINCT song_id) OVER whole_group AS num_songs
FROM (SELECT recording_id, min(reached) AS group_id FROM reach GROUP BY ALL)
JOIN recording USING (recording_id)
WINDOW whole_group AS (PARTITION BY group_id)
