SELECT pop_measure_type,
    row_number() OVER (measure ORDER BY avg_change DESC, entity_id) AS "position",
    entity_id AS composer_id, entity_name AS composer_name, min_date, max_date, avg_change,
    num_recordings
FROM (${changes_for_all_measures})
WHERE entity = 'composer'
WINDOW measure AS (PARTITION BY pop_measure_type)
QUALIFY "position" <= 10 OR "position" > count(*) OVER measure - 10
