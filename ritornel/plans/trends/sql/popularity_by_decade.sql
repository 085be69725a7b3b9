SELECT pop_measure_type_id, coalesce(label, 'all') AS decade, count(*) AS num_recordings,
    avg(value) AS avg_value, median(value::DOUBLE) AS median_value,
    first(recording_id ORDER BY value DESC, recording_id) AS top_recording_id
FROM (${current_values})
JOIN (
    SELECT recording_id, coalesce((year(recorded_date) // 10 * 10) || 's', 'unknown') AS label
    FROM recording
) USING (recording_id)
GROUP BY pop_measure_type_id, ROLLUP (label)
