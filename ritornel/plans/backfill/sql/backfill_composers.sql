WITH hits AS (
    SELECT query, tracks.items[1].id AS track_id, tracks.items[1].artists[1].name AS artist
    FROM search_response
    WHERE tracks IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY query ORDER BY fetched_at DESC, search_id DESC) = 1
), votes AS (
    SELECT song_id, count(DISTINCT artist) AS num_candidates, min(artist) AS composer_name,
        min(recording_id) AS recording_id, arg_min(track_id, recording_id) AS source_song_id
    FROM (${build_search_queries})
    JOIN hits USING (query)
    WHERE track_id IS NOT NULL AND artist IS NOT NULL
    GROUP BY song_id
), filled AS (
    SELECT *,
        row_number() OVER (ORDER BY song_id) + greatest(
            0, (SELECT max(composer_id) FROM composer), (SELECT max(composer_id) FROM song)
        ) AS composer_id
    FROM votes WHERE num_candidates = 1
)
SELECT song_id, coalesce(votes.num_candidates, 0) AS num_candidates,
    CASE coalesce(votes.num_candidates, 0)
        WHEN 0 THEN 'no_hit' WHEN 1 THEN 'filled' ELSE 'ambiguous'
    END AS status,
    filled.composer_name, filled.composer_id, filled.recording_id, filled.source_song_id
FROM song
LEFT JOIN votes USING (song_id)
LEFT JOIN filled USING (song_id)
WHERE song.composer_id IS NULL
