WITH responses AS (
    SELECT *, if(kind = 'tag_page', document -> '$.tracks.track[*]', [document]) AS entries
    FROM (${classified_responses})
    WHERE reason IS NULL AND kind IN ('chart_track', 'playlist_track', 'tag_page', 'list_track')
), sightings AS (
    SELECT source_id, fetched_at, response_id, place,
        entry ->> if(kind = 'tag_page', '$.mbid', '$.id') AS source_song_id,
        entry ->> if(kind = 'chart_track', '$.title', '$.name') AS title
    FROM (
        SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place FROM responses
    )
)
SELECT source_id, source_song_id, last(title ORDER BY fetched_at, response_id, place) AS title,
    min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, count(*) AS num_sightings
FROM sightings
WHERE source_song_id <> ''
GROUP BY source_id, source_song_id
