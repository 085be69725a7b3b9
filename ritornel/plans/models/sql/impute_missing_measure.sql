WITH pairs AS (
    SELECT recording_id,
        last(value ORDER BY date, popularity_measure_id) FILTER (pop_measure_type_id = 1)
            AS known_value,
        last(value ORDER BY date, popularity_measure_id) FILTER (pop_measure_type_id = 2) AS actual
    FROM popularity_measure
    WHERE date IS NOT NULL AND value >= 0
    GROUP BY recording_id
    HAVING known_value IS NOT NULL
), fitted AS (
    SELECT *, ln(1 + known_value::DOUBLE) AS x,
        regr_intercept(actual, x) OVER () + x * regr_slope(actual, x) OVER () AS on_line,
        count(DISTINCT known_value) FILTER (actual IS NOT NULL) OVER () AS num_points
    FROM pairs
)
SELECT recording_id, known_value, actual,
    CASE WHEN num_points > 1 THEN least(greatest(on_line, 0), 100) END AS estimate
FROM fitted
