WITH fate AS (${song_survivors})
SELECT f.song_id, f.kept_id, s.title AS kept_title, s.composer_id AS kept_composer_id,
    (SELECT count(*) FROM recording JOIN fate moved USING (song_id) WHERE moved.kept_id = f.kept_id)
        AS num_recordings
FROM fate f
JOIN song s ON s.song_id = f.kept_id
