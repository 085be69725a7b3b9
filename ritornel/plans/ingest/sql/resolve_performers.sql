WITH spellings AS (
    SELECT performer_name, lower(strip_accents(performer_name)) AS name_key,
        count(*) AS num_mentions
    FROM (SELECT unnest(performers) AS performer_name FROM (${staged_tracks}))
    GROUP BY ALL
), looked_up AS (
    SELECT *, min(performer_name) OVER (PARTITION BY name_key) AS first_spelling
    FROM spellings
    LEFT JOIN (
        SELECT lower(strip_accents(performer_name)) AS name_key, min(performer_id) AS existing_id
        FROM performer GROUP BY ALL
    ) USING (name_key)
)
SELECT performer_name, num_mentions, existing_id,
    coalesce(
        existing_id,
        dense_rank() OVER (PARTITION BY existing_id ORDER BY first_spelling) + greatest(
            0,
            (SELECT max(performer_id) FROM performer),
            (SELECT max(performer_id) FROM recording_performer)
        )
    ) AS performer_id
FROM looked_up
