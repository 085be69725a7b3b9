SELECT * FROM (${mean_changes}) WHERE pop_measure_type BETWEEN 1 AND 5 AND avg_change IS NOT NULL
