SELECT measure_type, pop_date, top_rank::INT AS service_rank_noties, popularity_measure_id, title,
    composer_name, performers, value
FROM (${ranked_readings})
WHERE top_rank <= 10
