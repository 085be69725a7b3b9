SELECT source_rank, pop_measure_type_id, entity_name AS performer_name, avg_popularity,
    num_counted AS num_recordings
FROM (${both_leaderboards})
WHERE entity = 'performer'
