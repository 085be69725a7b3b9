SELECT title, composer_name, performers, recorded_date, pop_date, service_name,
    top_rank::INT AS service_rank_noties, measure_type, value
FROM (${ranked_readings})
WHERE top_rank <= 10 AND pop_date = (SELECT max(date)::DATE FROM popularity_measure)
