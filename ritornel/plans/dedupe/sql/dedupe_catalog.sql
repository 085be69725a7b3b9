WITH ${merged_names}
SELECT * FROM (
    WITH ${merged_recordings}
    SELECT recording_id, song_id, composer_id, recorded_date, coalesce(ids, '') AS performer_ids,
        num_links, num_readings
    FROM (${recording_totals})
    LEFT JOIN song USING (song_id)
    LEFT JOIN (
        SELECT recording_id, string_agg(performer_id, ',' ORDER BY performer_id) AS ids
        FROM recording_performer GROUP BY ALL
    ) USING (recording_id)
)
