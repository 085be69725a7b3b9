WITH popularity_measure AS (
    FROM popularity_measure UNION ALL BY NAME (${popularity_snapshot})
)
SELECT measure_type, (row_number() OVER chart)::INT AS service_rank_noties, pop_date, service_name,
    recording_id, title, composer_name, performers, value
FROM (${described_readings})
WHERE pop_date = (SELECT max(date)::DATE FROM popularity_measure)
WINDOW chart AS (PARTITION BY pop_measure_type_id ORDER BY value DESC NULLS LAST, recording_id)
QUALIFY service_rank_noties <= 10
