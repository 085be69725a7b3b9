SELECT *, median(value::DOUBLE) OVER week AS baseline,
    if(value > baseline, 'spike', 'drop') AS direction
FROM (${daily_values})
WINDOW week AS (
    PARTITION BY recording_id, pop_measure_type_id ORDER BY pop_date
    RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
)
QUALIFY count(*) OVER week >= 4 AND baseline >= 10
    AND (value >= 1.5 * baseline OR value <= 0.75 * baseline)
