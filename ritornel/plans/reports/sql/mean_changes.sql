SELECT entity, pop_measure_type_id AS pop_measure_type, entity_id, entity_name,
    min(min_date) AS min_date, max(max_date) AS max_date,
    round(avg(pct_change), 6) AS avg_change, count(*) AS num_recordings
FROM (${series_endpoints})
JOIN (${unambiguous_links}) USING (recording_id)
JOIN (${recording_owners}) USING (recording_id)
WHERE song_id IN (SELECT song_id FROM song)
GROUP BY entity, pop_measure_type_id, entity_id, entity_name
