WITH orphans AS (
    SELECT recording_id FROM recording WHERE song_id NOT IN (SELECT song_id FROM song)
), children (table_name, recording_id, dangles) AS (
    SELECT 'recording_performer', recording_id,
        performer_id NOT IN (SELECT performer_id FROM performer)
    FROM recording_performer
    UNION ALL
    SELECT 'recording_source', recording_id, source_id NOT IN (SELECT source_id FROM music_service)
    FROM recording_source
    UNION ALL
    SELECT 'popularity_measure', recording_id,
        pop_measure_type_id NOT IN (SELECT pop_measure_type_id FROM pop_measure_type)
    FROM popularity_measure
), judged (table_name, fate) AS (
    SELECT table_name, CASE
        WHEN dangles OR recording_id NOT IN (SELECT recording_id FROM recording) THEN 'dangling'
        WHEN recording_id IN (FROM orphans) THEN 'cascaded'
        ELSE 'kept'
    END
    FROM children
    UNION ALL
    SELECT 'recording', if(recording_id IN (FROM orphans), 'dangling', 'kept') FROM recording
    UNION ALL
    SELECT 'song', if(song.composer_id IS DISTINCT FROM composer.composer_id, 'nulled', 'kept')
    FROM song LEFT JOIN composer USING (composer_id)
    UNION ALL
    SELECT 'pop_measure_type', if(own.source_id IS DISTINCT FROM named.source_id, 'nulled', 'kept')
    FROM pop_measure_type own LEFT JOIN music_service named USING (source_id)
    UNION ALL
    SELECT 'composer', 'kept' FROM composer
    UNION ALL
    SELECT 'performer', 'kept' FROM performer
    UNION ALL
    SELECT 'music_service', 'kept' FROM music_service
)
SELECT table_name, count(fate) AS rows_before,
    count(*) FILTER (fate = 'nulled') AS num_nulled,
    count(*) FILTER (fate = 'dangling') AS num_dangling,
    count(*) FILTER (fate = 'cascaded') AS num_cascaded,
    count(*) FILTER (fate IN ('kept', 'nulled')) AS rows_after
FROM (${table_profiles}) LEFT JOIN judged USING (table_name)
GROUP BY table_name
