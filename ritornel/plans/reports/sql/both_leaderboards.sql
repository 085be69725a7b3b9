SELECT entity, pop_measure_type_id,
    (row_number() OVER board)::INT AS source_rank,
    entity_id, entity_name, avg_popularity, num_counted
FROM (${mean_popularity})
WHERE num_counted > 1
WINDOW board AS (
    PARTITION BY entity, pop_measure_type_id ORDER BY avg_popularity DESC NULLS LAST, entity_id
)
QUALIFY source_rank <= 10
