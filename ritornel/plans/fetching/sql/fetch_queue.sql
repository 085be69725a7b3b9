WITH services (kind, source_id) AS (
    VALUES ('album', 1), ('chart_track', 1), ('playlist_index', 2), ('playlist_page', 2),
        ('playlist_track', 2), ('tag_page', 3)
), requests (source_id, kind, request_key) AS (
    SELECT source_id, 'popularity', source_song_id FROM (${fetch_work_list})
    UNION
    SELECT source_id, kind, request_key FROM (${missing_crawl_requests}) JOIN services USING (kind)
    UNION
    SELECT 2, 'search', query FROM (${build_search_queries}) WHERE NOT answered
    UNION
    SELECT 2, 'playlist_page', uri || '@0' FROM (${find_genre_playlists})
    WHERE uri != '' AND uri || '@0' NOT IN (
        SELECT request_key FROM (${newest_responses}) WHERE kind = 'playlist_page'
    )
), fetches (source_id, kind, request_key, fetch_id, fetched_at) AS (
    SELECT source_id, 'popularity', source_song_id, payload_id, fetched_at FROM popularity_payload
    UNION
    SELECT 2, 'search', query, search_id, fetched_at FROM search_response
    UNION
    SELECT services.source_id, kind, request_key, response_id, fetched_at
    FROM crawl_response JOIN services USING (kind)
)
SELECT source_id, kind, request_key, count(fetch_id) AS num_attempts,
    max(fetched_at) AS last_attempt_at
FROM requests LEFT JOIN fetches USING (source_id, kind, request_key)
GROUP BY ALL
