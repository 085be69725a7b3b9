SELECT entity, pop_measure_type_id, entity_id, entity_name,
    ((2 * sum(value) + sign(sum(value)) * count(value)) // nullif(2 * count(value), 0))::BIGINT
        AS avg_popularity,
    count(DISTINCT work_id) AS num_counted
FROM popularity_measure
JOIN (${recording_owners}) USING (recording_id)
GROUP BY ALL
