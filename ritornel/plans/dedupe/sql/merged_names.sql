-- Table expressions that stand in for the tables once names and titles are merged.
composer_fate AS (${composer_survivors}),
performer_fate AS (${performer_survivors}),
song_fate AS (${song_survivors}),
composer AS (SELECT * FROM composer WHERE composer_id IN (SELECT kept_id FROM composer_fate)),
performer AS (SELECT * FROM performer WHERE performer_id IN (SELECT kept_id FROM performer_fate)),
song AS (
    SELECT song_id, coalesce(kept_id, composer_id) AS composer_id, title
    FROM song LEFT JOIN composer_fate USING (composer_id)
    WHERE song_id IN (SELECT kept_id FROM song_fate)
),
recording AS (
    SELECT recording_id, coalesce(kept_id, song_id) AS song_id, recorded_date
    FROM recording LEFT JOIN song_fate USING (song_id)
),
recording_performer AS (
    SELECT DISTINCT recording_id, coalesce(kept_id, performer_id) AS performer_id
    FROM recording_performer LEFT JOIN performer_fate USING (performer_id)
)
