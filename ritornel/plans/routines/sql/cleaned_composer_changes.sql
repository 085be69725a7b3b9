WITH ${merged_names}
SELECT * FROM (
    WITH ${merged_recordings}
    SELECT pop_measure_type_id AS pop_measure_type, composer_id, composer_name,
        round(avg(pct_change) FILTER (source_id IS NOT NULL), 6) AS avg_change,
        count(source_id) AS num_recordings, count(*) - count(source_id) AS num_left_out
    FROM (${series_endpoints})
    JOIN recording USING (recording_id)
    JOIN song USING (song_id)
    JOIN composer USING (composer_id)
    LEFT JOIN (${unambiguous_links}) USING (recording_id)
    WHERE pop_measure_type_id BETWEEN 1 AND 5
    GROUP BY ALL
)
