SELECT *, lag(pop_date) OVER series AS previous_date,
    try_cast(value::HUGEINT - lag(value) OVER series AS BIGINT) AS value_change,
    avg(value) OVER week AS mean_7d, count(*) OVER week AS days_7d
FROM (${daily_values})
WINDOW series AS (PARTITION BY recording_id, pop_measure_type_id ORDER BY pop_date),
    week AS (
        PARTITION BY recording_id, pop_measure_type_id ORDER BY pop_date
        RANGE INTERVAL 6 DAYS PRECEDING
    )
