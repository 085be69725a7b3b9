SELECT song_id, pop_measure_type_id, title,
    count(*) FILTER (holiday) AS holiday_readings, count(*) FILTER (NOT holiday) AS other_readings,
    avg(value) FILTER (holiday) AS holiday_mean, avg(value) FILTER (NOT holiday) AS other_mean,
    holiday_mean / nullif(other_mean, 0) AS lift
FROM (
    SELECT *, strftime(date, '%m-%d') BETWEEN '12-18' AND '12-26' AS holiday
    FROM popularity_measure
    WHERE date IS NOT NULL AND value IS NOT NULL
)
JOIN recording USING (recording_id)
JOIN song USING (song_id)
GROUP BY song_id, pop_measure_type_id, title
HAVING holiday_readings > 0 AND other_readings > 0
