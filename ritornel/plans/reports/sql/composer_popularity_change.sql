SELECT pop_measure_type, entity_id AS composer_id, entity_name AS composer_name,
    min_date, max_date, avg_change, num_recordings
FROM (${mean_changes})
WHERE entity = 'composer' AND pop_measure_type = 2
