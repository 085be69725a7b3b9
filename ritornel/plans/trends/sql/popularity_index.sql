WITH daily AS (${daily_values}), days AS (
    SELECT pop_measure_type_id, pop_date, count(*) AS num_recordings,
        lag(pop_date) OVER (PARTITION BY pop_measure_type_id ORDER BY pop_date) AS previous_date
    FROM daily
    GROUP BY pop_measure_type_id, pop_date
), ratios AS (
    SELECT pop_measure_type_id, pop_date, num_recordings, previous_date,
        count(earlier) AS num_matched,
        CASE WHEN least(sum(earlier), sum(value) FILTER (earlier IS NOT NULL)) > 0
            THEN sum(value) FILTER (earlier IS NOT NULL) / sum(earlier)
        END AS day_ratio
    FROM days
    JOIN daily USING (pop_measure_type_id, pop_date)
    LEFT JOIN (
        SELECT recording_id, pop_measure_type_id, pop_date AS previous_date, value AS earlier
        FROM daily
    ) USING (recording_id, pop_measure_type_id, previous_date)
    GROUP BY ALL
)
SELECT *, 100 * coalesce(
    product(day_ratio) OVER (PARTITION BY pop_measure_type_id ORDER BY pop_date), 1
) AS index_value
FROM ratios
