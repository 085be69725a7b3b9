WITH daily AS (
    SELECT recording_id, pop_measure_type_id, date::DATE AS pop_date, count(*) AS times
    FROM popularity_measure
    WHERE date IS NOT NULL
    GROUP BY ALL
), series AS (
    SELECT recording_id, pop_measure_type_id, min(pop_date) AS first_day,
        (recording_id, pop_measure_type_id) IN (
            SELECT (recording_id, pop_measure_type_id)
            FROM recording_source JOIN pop_measure_type USING (source_id)
        ) AS linked
    FROM daily
    GROUP BY recording_id, pop_measure_type_id
), calendar AS (
    SELECT pop_measure_type_id,
        unnest((
            SELECT generate_series(min(pop_date), max(pop_date), INTERVAL 1 DAY) FROM daily
        ))::DATE AS pop_date
    FROM pop_measure_type
)
SELECT pop_measure_type_id, pop_date, count(*) FILTER (linked AND first_day <= pop_date) AS num_due,
    count(times) FILTER (linked) AS num_read, num_due - num_read AS num_missed,
    count(*) FILTER (linked AND times > 1) AS num_repeated,
    count(times) FILTER (NOT linked) AS num_unlinked
FROM calendar
LEFT JOIN series USING (pop_measure_type_id)
LEFT JOIN daily USING (recording_id, pop_measure_type_id, pop_date)
GROUP BY pop_measure_type_id, pop_date
