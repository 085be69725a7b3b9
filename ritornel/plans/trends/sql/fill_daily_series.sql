WITH daily AS (${daily_values}), calendar AS (
    SELECT recording_id, pop_measure_type_id,
        unnest(generate_series(min(pop_date), max(pop_date), INTERVAL 1 DAY))::DATE AS pop_date
    FROM daily
    GROUP BY recording_id, pop_measure_type_id
)
SELECT calendar.*, daily.value, (calendar.pop_date - daily.pop_date)::INT AS days_stale
FROM calendar
ASOF JOIN daily USING (recording_id, pop_measure_type_id, pop_date)
