SELECT pop_measure_type_id, source_rank, entity_id AS composer_id, entity_name AS composer_name,
    avg_popularity, num_counted AS num_songs
FROM (${both_leaderboards})
WHERE entity = 'composer'
