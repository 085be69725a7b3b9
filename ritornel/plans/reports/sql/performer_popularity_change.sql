SELECT pop_measure_type, entity_id AS performer_id, entity_name AS performer_name,
    min_date, max_date, avg_change, num_recordings
FROM (${mean_changes})
WHERE entity = 'performer' AND pop_measure_type = 1
