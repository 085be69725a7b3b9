WITH tracks AS (
    SELECT source_id, source_song_id, song_id, recorded_date,
        CASE WHEN recorded_date IS NULL
            THEN row_number() OVER (ORDER BY source_id, source_song_id)
        END AS undated_no
    FROM (${staged_tracks})
    JOIN (
        SELECT lower(strip_accents(title)) AS title_key, min(song_id) AS song_id
        FROM song GROUP BY ALL
    ) ON title_key = lower(strip_accents(title))
)
SELECT source_id, source_song_id, song_id, recorded_date, existing_id,
    coalesce(
        existing_id,
        (${last_recording_id}) + dense_rank() OVER (
            PARTITION BY existing_id ORDER BY song_id, recorded_date NULLS FIRST, undated_no
        )
    ) AS recording_id
FROM tracks
LEFT JOIN (
    SELECT song_id, recorded_date, min(recording_id) AS existing_id FROM recording GROUP BY ALL
) USING (song_id, recorded_date)
