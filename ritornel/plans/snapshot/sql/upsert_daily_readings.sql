SELECT recording_id, pop_measure_type_id, date::DATE AS pop_date, count(*) AS num_readings,
    min(value) AS min_value, max(value) AS max_value, avg(value) AS avg_value,
    last(value ORDER BY date, popularity_measure_id) FILTER (value IS NOT NULL) AS last_value
FROM popularity_measure
WHERE date IS NOT NULL
GROUP BY ALL
