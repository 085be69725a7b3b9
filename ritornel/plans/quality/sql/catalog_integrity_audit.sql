WITH foreign_keys (child_table, column_name, child_ids) AS (
    SELECT 'song', 'composer_id', list(composer_id) FROM song
    UNION ALL
    SELECT 'recording', 'song_id', list(song_id) FROM recording
    UNION ALL
    SELECT 'recording_performer', 'recording_id', list(recording_id) FROM recording_performer
    UNION ALL
    SELECT 'recording_performer', 'performer_id', list(performer_id) FROM recording_performer
    UNION ALL
    SELECT 'recording_source', 'recording_id', list(recording_id) FROM recording_source
    UNION ALL
    SELECT 'recording_source', 'source_id', list(source_id) FROM recording_source
    UNION ALL
    SELECT 'popularity_measure', 'recording_id', list(recording_id) FROM popularity_measure
    UNION ALL
    SELECT 'popularity_measure', 'pop_measure_type_id', list(pop_measure_type_id)
    FROM popularity_measure
    UNION ALL
    SELECT 'pop_measure_type', 'source_id', list(source_id) FROM pop_measure_type
), children AS (
    SELECT child_table, column_name, unnest(child_ids) AS id FROM foreign_keys
), parents (column_name, id) AS (
    SELECT 'composer_id', composer_id FROM composer
    UNION ALL
    SELECT 'performer_id', performer_id FROM performer
    UNION ALL
    SELECT 'song_id', song_id FROM song
    UNION ALL
    SELECT 'recording_id', recording_id FROM recording
    UNION ALL
    SELECT 'source_id', source_id FROM music_service
    UNION ALL
    SELECT 'pop_measure_type_id', pop_measure_type_id FROM pop_measure_type
)
SELECT child_table, column_name, coalesce(len(child_ids), 0) AS num_rows,
    coalesce(len(child_ids) - list_count(child_ids), 0) AS num_null,
    coalesce(dangling, 0) AS num_dangling, coalesce(missing, 0) AS num_missing_ids,
    coalesce(unused, 0) AS num_unused_parents
FROM foreign_keys
LEFT JOIN (
    SELECT child_table, column_name, count(id) AS dangling, count(DISTINCT id) AS missing
    FROM children ANTI JOIN parents USING (column_name, id)
    GROUP BY ALL
) USING (child_table, column_name)
LEFT JOIN (
    SELECT child_table, column_name, count(*) AS unused
    FROM (SELECT child_table, column_name, id FROM foreign_keys JOIN parents USING (column_name))
    ANTI JOIN children USING (child_table, column_name, id)
    GROUP BY ALL
) USING (child_table, column_name)
