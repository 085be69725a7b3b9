SELECT recording_id, pop_measure_type_id, date::DATE AS pop_date,
    last(value ORDER BY date, popularity_measure_id) AS value
FROM popularity_measure
WHERE date IS NOT NULL AND value IS NOT NULL
GROUP BY ALL
