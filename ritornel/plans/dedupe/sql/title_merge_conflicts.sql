WITH songs AS (
    SELECT song_id, kept_id, title, composer_name, lower(strip_accents(composer_name)) AS name_key,
        (SELECT count(*) FROM recording r WHERE r.song_id = song.song_id) AS num_recordings
    FROM song
    JOIN (${song_survivors}) USING (song_id)
    LEFT JOIN composer USING (composer_id)
)
SELECT kept.kept_id, kept.title, kept.composer_name AS kept_composer_name, count(*) AS num_songs,
    count(DISTINCT member.name_key) AS num_composers,
    coalesce(sum(member.num_recordings) FILTER (
        member.name_key IS NOT NULL AND member.name_key IS DISTINCT FROM kept.name_key
    ), 0)::BIGINT AS num_reassigned_recordings
FROM songs member
JOIN songs kept ON kept.song_id = member.kept_id
GROUP BY ALL
HAVING num_composers > 1
