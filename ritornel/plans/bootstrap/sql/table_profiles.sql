WITH profiles (table_name, num_rows, num_keys, num_null_cells, num_too_long, num_refused) AS (
    SELECT 'composer', count(*), count(DISTINCT composer_id),
        count(*) - count(composer_name), count(*) FILTER (length(composer_name) > 250),
        (SELECT count(*) FROM composer) - count(*)
    FROM (SELECT DISTINCT * FROM composer)
    UNION ALL
    SELECT 'performer', count(*), count(DISTINCT performer_id),
        count(*) - count(performer_name), count(*) FILTER (length(performer_name) > 250),
        (SELECT count(*) FROM performer) - count(*)
    FROM (SELECT DISTINCT * FROM performer)
    UNION ALL
    SELECT 'song', count(*), count(DISTINCT song_id),
        3 * count(*) - count(composer_id) - count(title) - count(year),
        count(*) FILTER (length(title) > 250),
        (SELECT count(*) FROM song) - count(*)
    FROM (SELECT DISTINCT * FROM song)
    UNION ALL
    SELECT 'recording', count(*), count(DISTINCT recording_id),
        2 * count(*) - count(song_id) - count(recorded_date), 0,
        (SELECT count(*) FROM recording) - count(*)
    FROM (SELECT DISTINCT * FROM recording)
    UNION ALL
    SELECT 'recording_performer', count(*), count(DISTINCT (recording_id, performer_id)), 0, 0,
        (SELECT count(*) FROM recording_performer) - count(*)
    FROM (SELECT DISTINCT * FROM recording_performer)
    UNION ALL
    SELECT 'recording_source', count(*), count(DISTINCT (recording_id, source_id, source_song_id)),
        0, count(*) FILTER (length(source_song_id) > 50), 0
    FROM recording_source
    UNION ALL
    SELECT 'popularity_measure', count(*), count(DISTINCT popularity_measure_id),
        2 * count(*) - count(date) - count(value), 0,
        (SELECT count(*) FROM popularity_measure) - count(*)
    FROM (SELECT DISTINCT * FROM popularity_measure)
    UNION ALL
    SELECT 'music_service', count(*), count(DISTINCT source_id),
        count(*) - count(name), count(*) FILTER (length(name) > 45),
        (SELECT count(*) FROM music_service) - count(*)
    FROM (SELECT DISTINCT * FROM music_service)
    UNION ALL
    SELECT 'pop_measure_type', count(*), count(DISTINCT pop_measure_type_id),
        2 * count(*) - count(type_name) - count(source_id),
        count(*) FILTER (length(type_name) > 45),
        (SELECT count(*) FROM pop_measure_type) - count(*)
    FROM (SELECT DISTINCT * FROM pop_measure_type)
)
SELECT * FROM profiles
