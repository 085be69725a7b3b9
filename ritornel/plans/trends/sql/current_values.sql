SELECT recording_id, pop_measure_type_id, arg_max(value, pop_date) AS value
FROM (${daily_values})
GROUP BY ALL
