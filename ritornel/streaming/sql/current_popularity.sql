SELECT recording_id, pop_measure_type_id,
    last(value ORDER BY date, popularity_measure_id) AS current_value, max(date) AS read_at,
    list(value ORDER BY date, popularity_measure_id)[-2] AS previous_value,
    max(value) AS peak_value, first(date ORDER BY value DESC, date) AS peak_at,
    count(*) AS num_readings
FROM popularity_measure
WHERE date IS NOT NULL AND value IS NOT NULL
GROUP BY ALL
