SELECT pop_measure_type_id, coalesce(monday, 'all') AS period, count(*) AS num_readings,
    count(DISTINCT recording_id) AS num_recordings, count(DISTINCT song_id) AS num_songs,
    count(DISTINCT composer_id) AS num_composers
FROM (
    SELECT *, strftime(date_trunc('week', date), '%Y-%m-%d') AS monday
    FROM popularity_measure
    WHERE date IS NOT NULL
)
LEFT JOIN recording USING (recording_id)
LEFT JOIN song USING (song_id)
GROUP BY pop_measure_type_id, ROLLUP (monday)
