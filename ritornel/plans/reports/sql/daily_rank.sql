SELECT popularity_measure_id, pop_measure_type_id, pop_date, recording_id, value, top_rank,
    bottom_rank
FROM (${ranked_readings})
