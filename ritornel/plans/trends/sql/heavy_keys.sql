SELECT entity, entity_id, count(*) AS approx_readings
FROM (
    SELECT unnest(['recording', 'song', 'composer']) AS entity,
        unnest([recording_id, song_id, composer_id]) AS entity_id
    FROM popularity_measure
    LEFT JOIN recording USING (recording_id)
    LEFT JOIN song USING (song_id)
)
WHERE entity_id IS NOT NULL
GROUP BY ALL
HAVING 100 * count(*) >= (SELECT count(*) FROM popularity_measure)
