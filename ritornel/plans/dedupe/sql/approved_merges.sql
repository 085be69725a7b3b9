WITH performer_groups AS (
    SELECT performer_id, group_id AS performer_kept FROM (${name_variant_groups})
),
recording_groups AS (SELECT recording_id, group_id AS kept FROM (${linked_recording_groups})),
casts AS (
    SELECT kept AS recording_id, string_agg(member, ',' ORDER BY member) AS ids
    FROM (
        SELECT DISTINCT kept, coalesce(performer_kept, performer_id) AS member
        FROM recording_performer
        JOIN recording_groups USING (recording_id)
        LEFT JOIN performer_groups USING (performer_id)
    )
    GROUP BY kept
),
counts AS (
    SELECT kept AS recording_id,
        count(*) FILTER (kind = 'recording') AS num_merged,
        count(DISTINCT track) AS num_links,
        count(*) FILTER (kind = 'reading') AS num_readings
    FROM (
        SELECT recording_id, 'recording' AS kind, NULL AS track FROM recording
        UNION ALL
        SELECT recording_id, 'link', source_id || ':' || source_song_id FROM recording_source
        UNION ALL
        SELECT recording_id, 'reading', NULL FROM popularity_measure
    )
    JOIN recording_groups USING (recording_id)
    GROUP BY kept
)
SELECT recording_id, song_id, recorded_date, num_merged, coalesce(ids, '') AS performer_ids,
    num_links, num_readings
FROM recording JOIN counts USING (recording_id) LEFT JOIN casts USING (recording_id)
