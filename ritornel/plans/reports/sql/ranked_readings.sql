SELECT *,
    row_number() OVER (chart ORDER BY value DESC NULLS LAST, popularity_measure_id) AS top_rank,
    row_number() OVER (chart ORDER BY value ASC NULLS FIRST, popularity_measure_id) AS bottom_rank
FROM (${described_readings})
WHERE pop_date IS NOT NULL
WINDOW chart AS (PARTITION BY pop_measure_type_id, pop_date)
