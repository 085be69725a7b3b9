WITH fate AS (${composer_survivors})
SELECT f.composer_id, f.kept_id, c.composer_name AS kept_name,
    (SELECT count(*) FROM song JOIN fate moved USING (composer_id) WHERE moved.kept_id = f.kept_id)
        AS num_songs
FROM fate f
JOIN composer c ON c.composer_id = f.kept_id
