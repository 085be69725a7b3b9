SELECT (SELECT greatest(max(popularity_measure_id), 0) FROM popularity_measure)
        + row_number() OVER (ORDER BY fetched_at, payload_id, recording_id, pop_measure_type_id)
        AS popularity_measure_id,
    recording_id, pop_measure_type_id, fetched_at AS date, value
FROM (${payload_figures})
JOIN recording_source USING (source_id, source_song_id)
WHERE reason IS NULL
