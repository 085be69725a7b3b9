WITH ${merged_names}
SELECT * FROM (
    WITH ${merged_recordings}
    SELECT * FROM (
        WITH backfilled AS (SELECT * FROM (${backfill_composers}) WHERE status = 'filled'),
        composer AS (FROM composer UNION ALL SELECT composer_id, composer_name FROM backfilled),
        song AS (
            SELECT song_id, coalesce(song.composer_id, backfilled.composer_id) AS composer_id, title
            FROM song LEFT JOIN backfilled USING (song_id)
        ),
        recording_source AS (
            FROM recording_source UNION ALL SELECT recording_id, 2, source_song_id FROM backfilled
        )
        SELECT * FROM (
            WITH ${merged_names}
            SELECT * FROM (
                WITH ${merged_recordings}
                SELECT song_id, title, composer_name,
                    song_id IN (SELECT song_id FROM backfilled) AS was_backfilled,
                    count(recording_id) AS num_recordings,
                    coalesce(sum(num_links), 0)::BIGINT AS num_links,
                    coalesce(sum(num_readings), 0)::BIGINT AS num_readings
                FROM song
                LEFT JOIN composer USING (composer_id)
                LEFT JOIN (${recording_totals}) USING (song_id)
                GROUP BY song_id, title, composer_name
            )
        )
    )
)
