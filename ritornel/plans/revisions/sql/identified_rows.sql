-- Every row of the seven tables by its identity, with its other values as named cells.
SELECT table_name, row_key, cells, count(*) AS copies
FROM (
    SELECT 'composer', composer_id::TEXT, [['composer_name', composer_name]] FROM composer
    UNION ALL
    SELECT 'performer', performer_id::TEXT, [['performer_name', performer_name]] FROM performer
    UNION ALL
    SELECT 'song', song_id::TEXT, [['composer_id', composer_id::TEXT], ['title', title]] FROM song
    UNION ALL
    SELECT 'recording', recording_id::TEXT,
        [['song_id', song_id::TEXT], ['recorded_date', recorded_date::TEXT]]
    FROM recording
    UNION ALL
    SELECT 'recording_performer', concat_ws(':', recording_id, performer_id), []
    FROM recording_performer
    UNION ALL
    SELECT 'recording_source', concat_ws(':', recording_id, source_id, source_song_id), []
    FROM recording_source
    UNION ALL
    SELECT 'popularity_measure', popularity_measure_id::TEXT, [
        ['pop_measure_type_id', pop_measure_type_id::TEXT], ['date', date::TEXT],
        ['value', value::TEXT], ['recording_id', recording_id::TEXT]
    ]
    FROM popularity_measure
) listed (table_name, row_key, cells)
GROUP BY ALL
