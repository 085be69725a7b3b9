SELECT recording_id, pop_measure_type_id, count(*) AS num_days, first_day,
    round(regr_slope(value, pop_date - first_day), 6) AS slope,
    round(regr_intercept(value, pop_date - first_day), 6) AS intercept,
    CASE WHEN min(value) < max(value) THEN round(regr_r2(value, pop_date - first_day), 6) END
        AS r_squared
FROM (
    SELECT *, min(pop_date) OVER (PARTITION BY recording_id, pop_measure_type_id) AS first_day
    FROM (${daily_values})
)
GROUP BY recording_id, pop_measure_type_id, first_day
HAVING count(*) > 1
