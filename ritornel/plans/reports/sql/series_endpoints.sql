SELECT *,
    (ending_value::HUGEINT - starting_value)::DOUBLE / nullif(ending_value, 0) * 100 AS pct_change
FROM (
    SELECT recording_id, pop_measure_type_id,
        first(value ORDER BY date, popularity_measure_id) AS starting_value,
        last(value ORDER BY date, popularity_measure_id) AS ending_value,
        min(date) AS min_date, max(date) AS max_date, count(*) AS num_readings
    FROM popularity_measure
    WHERE date IS NOT NULL
    GROUP BY ALL
)
