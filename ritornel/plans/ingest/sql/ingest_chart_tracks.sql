WITH newest AS (${newest_responses}), listed (request_key) AS (
    SELECT unnest(document ->> '$.tracks.data[*].id') FROM newest WHERE kind = 'chart'
    UNION ALL
    SELECT unnest(album.document ->> '$.tracks.data[*].id')
    FROM (SELECT unnest(document ->> '$.albums.data[*].id') AS id FROM newest WHERE kind = 'chart')
    JOIN newest album ON album.kind = 'album' AND album.request_key = id
), loaded AS MATERIALIZED (
    SELECT *, (${last_recording_id}) + row_number() OVER (ORDER BY source_song_id) AS recording_id
    FROM listed
    JOIN (${described_tracks}) USING (request_key)
    WHERE kind = 'chart_track' AND source_song_id = request_key AND len(performers) > 0
), credits AS (
    SELECT DISTINCT recording_id, source_song_id, title, recorded_date,
        lower(strip_accents(unnest(performers))) AS name_key
    FROM loaded
)
SELECT recording_id, source_song_id, title, recorded_date, count(*) AS num_performers,
    coalesce(string_agg(existing_id, ',' ORDER BY existing_id), '') AS reused_performer_ids
FROM credits
LEFT JOIN (
    SELECT lower(strip_accents(performer_name)) AS name_key, min(performer_id) AS existing_id
    FROM performer GROUP BY ALL
) USING (name_key)
GROUP BY recording_id, source_song_id, title, recorded_date
