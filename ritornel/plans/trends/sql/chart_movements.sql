WITH ranked AS (
    SELECT *,
        row_number() OVER (
            PARTITION BY pop_measure_type_id, pop_date ORDER BY value DESC, recording_id
        ) AS place,
        dense_rank() OVER (PARTITION BY pop_measure_type_id ORDER BY pop_date) AS day_no
    FROM (${daily_values})
), moved AS (
    SELECT *,
        CASE WHEN lag(day_no) OVER series = day_no - 1 THEN lag(place) OVER series END
            AS previous_rank
    FROM ranked
    WINDOW series AS (PARTITION BY recording_id, pop_measure_type_id ORDER BY pop_date)
)
SELECT pop_measure_type_id, pop_date, place::INT AS chart_rank, recording_id, value, previous_rank,
    (min(place) OVER series)::INT AS peak_rank, count(*) OVER series AS days_on_chart,
    day_no + 1 - max(day_no) FILTER (coalesce(previous_rank > 100, true)) OVER series AS streak
FROM moved
WHERE place <= 100
WINDOW series AS (PARTITION BY recording_id, pop_measure_type_id ORDER BY pop_date)
