WITH newest AS (${newest_responses}), albums (request_key) AS (
    SELECT unnest(document ->> '$.albums.data[*].id') FROM newest WHERE kind = 'chart'
), listed (kind, request_key) AS (
    SELECT 'album', request_key FROM albums
    UNION
    SELECT 'chart_track', unnest(document ->> '$.tracks.data[*].id') FROM newest
    WHERE kind = 'chart' OR kind = 'album' AND request_key IN (FROM albums)
    UNION
    SELECT 'playlist_track', unnest(document ->> '$.items[*].track.id') FROM newest
    WHERE kind = 'playlist_page'
    UNION
    SELECT kind, nullif(document ->> '$.next', '') FROM newest
    WHERE kind IN ('playlist_index', 'playlist_page')
    UNION
    SELECT kind, regexp_replace(request_key, '@[^@]*$', '') || '@'
        || unnest(generate_series(1, try_cast(document ->> '$.tracks."@attr".totalPages' AS INT)))
    FROM newest WHERE kind = 'tag_page'
)
SELECT kind, request_key, coalesce(status, 'never_fetched') AS status
FROM listed
LEFT JOIN (${validate_crawl_responses}) USING (kind, request_key)
WHERE request_key IS NOT NULL AND used_response_id IS NULL
