WITH keyed (table_name, id, label, group_key) AS (
    SELECT 'composer', composer_id, composer_name, lower(strip_accents(composer_name)) FROM composer
    UNION ALL
    SELECT 'performer', performer_id, performer_name, lower(strip_accents(performer_name))
    FROM performer
    UNION ALL
    SELECT 'song', song_id, title, lower(strip_accents(title)) FROM song WHERE title IS NOT NULL
    UNION ALL
    SELECT 'recording', recording_id, song_id::VARCHAR, song_id::VARCHAR FROM recording
    UNION ALL
    SELECT 'recording_source', recording_id, concat_ws(':', source_id, source_song_id),
        concat_ws(':', recording_id, source_id, source_song_id)
    FROM recording_source
)
SELECT table_name, min(id) AS first_id, arg_min(label, id) AS label, count(*) AS num_rows
FROM keyed
GROUP BY table_name, group_key
HAVING count(*) > 1
