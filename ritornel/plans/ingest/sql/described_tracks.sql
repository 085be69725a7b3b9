WITH newest AS (${newest_responses}), tracks AS (
    SELECT * FROM newest WHERE kind IN ('chart_track', 'playlist_track', 'list_track')
    UNION ALL
    SELECT * REPLACE (unnest(document -> '$.tracks.track[*]') AS document)
    FROM newest WHERE kind = 'tag_page'
), members AS (
    SELECT kind, request_key, source_id,
        document ->> if(kind = 'tag_page', '$.mbid', '$.id') AS source_song_id,
        document ->> if(kind = 'chart_track', '$.title', '$.name') AS title,
        [
            name FOR name IN CASE
                WHEN kind IN ('chart_track', 'tag_page') THEN [document ->> '$.artist.name']
                ELSE document ->> '$.artists[*].name'
            END IF name IS NOT NULL
        ] AS artists,
        CASE
            WHEN kind = 'chart_track' THEN document ->> '$.release_date'
            WHEN kind <> 'tag_page' THEN document ->> '$.album.release_date'
        END AS released,
        CASE WHEN kind = 'playlist_track' THEN document ->> '$.album.release_date_precision' END
            AS given_precision
    FROM tracks
), parsed AS (
    SELECT *,
        CASE kind
            WHEN 'chart_track'
                THEN flatten([string_split_regex(name, ', | and |/') FOR name IN artists])
            WHEN 'playlist_track' THEN flatten([string_split(name, '/') FOR name IN artists])
            ELSE artists
        END AS pieces,
        [
            name FOR name, place IN pieces
            IF kind <> 'playlist_track' OR list_position(pieces, name) = place
        ] AS names,
        kind = 'playlist_track' AND len(names) > 1 AS has_composer,
        try_cast(CASE given_precision
            WHEN 'year' THEN released[:4] || '-01-01'
            WHEN 'month' THEN released[:7] || '-01'
            ELSE released[:10]
        END AS DATE) AS release_day
    FROM members
)
SELECT kind, request_key, source_id, source_song_id, title,
    CASE WHEN has_composer THEN names[1] END AS composer_name,
    CASE WHEN has_composer THEN names[2:] ELSE names END AS performers,
    CASE WHEN year(release_day) >= 1 THEN release_day END AS recorded_date,
    CASE WHEN year(release_day) >= 1 THEN given_precision END AS date_precision
FROM parsed
