SELECT pop_measure_type_id, date::DATE AS pop_date, count(*) AS num_readings,
    count(*) - count(value) AS num_null, count(*) FILTER (value = 0) AS num_zero,
    min(value) AS min_value, max(value) AS max_value, avg(value) AS avg_value
FROM popularity_measure
WHERE date IS NOT NULL
GROUP BY ALL
