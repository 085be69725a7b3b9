WITH weekly AS (
    SELECT composer_id, pop_measure_type_id, week_start, composer_name, count(*) AS num_recordings,
        avg(value) AS avg_value, sum(value) AS total
    FROM (
        SELECT recording_id, pop_measure_type_id, date_trunc('week', pop_date)::DATE AS week_start,
            arg_max(value, pop_date) AS value
        FROM (${daily_values})
        GROUP BY ALL
    )
    JOIN recording USING (recording_id)
    JOIN song USING (song_id)
    JOIN composer USING (composer_id)
    GROUP BY ALL
)
SELECT now.* EXCLUDE (total),
    now.total
        / nullif(sum(now.total) OVER (PARTITION BY now.pop_measure_type_id, now.week_start), 0)
        AS share,
    now.avg_value / nullif(earlier.avg_value, 0) AS growth
FROM weekly now
LEFT JOIN weekly earlier
    ON earlier.composer_id = now.composer_id
    AND earlier.pop_measure_type_id = now.pop_measure_type_id
    AND earlier.week_start = now.week_start - 7
