SELECT source_rank, pop_measure_type_id, entity_name AS composer_name, avg_popularity,
    num_counted AS num_songs
FROM (${both_leaderboards})
WHERE entity = 'composer'
