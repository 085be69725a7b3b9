SELECT song_id,
    CASE WHEN title IS NULL THEN song_id ELSE first(song_id) OVER same_title END AS kept_id
FROM song
WINDOW same_title AS (
    PARTITION BY lower(strip_accents(title)) ORDER BY composer_id IS NULL, song_id
)
