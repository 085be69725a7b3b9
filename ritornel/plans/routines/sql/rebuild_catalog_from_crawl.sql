WITH loaded AS MATERIALIZED (
    SELECT title, source_id, source_song_id, composer_name,
        coalesce('titled ' || lower(strip_accents(title)), 'untitled ' || row_number() OVER ())
            AS song_key,
        list_sort(list_distinct([lower(strip_accents(name)) FOR name IN performers])) AS members
    FROM (${staged_tracks})
), judged AS (
    SELECT *,
        EXISTS (
            FROM loaded other
            WHERE other.song_key = own.song_key AND len(other.members) > len(own.members)
                AND list_has_all(other.members, own.members)
        ) AS contained
    FROM loaded own
)
SELECT min(title) AS least_title, count(*) AS num_tracks,
    count(DISTINCT (source_id, source_song_id)) AS num_track_ids,
    count(DISTINCT source_id) AS num_services, count(composer_name) > 0 AS has_composer,
    len(list_distinct(flatten(list(members)))) AS num_performers,
    count(DISTINCT members) FILTER (NOT contained) AS num_recordings
FROM judged
GROUP BY song_key
