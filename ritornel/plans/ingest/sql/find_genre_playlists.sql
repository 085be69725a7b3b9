SELECT request_key, page_offset + place AS "position", item ->> '$.uri' AS uri,
    item ->> '$.name' AS name
FROM (
    SELECT request_key, coalesce(try_cast(document ->> '$.offset' AS BIGINT), 0) AS page_offset,
        unnest(document -> '$.items[*]') AS item,
        generate_subscripts(document -> '$.items[*]', 1) AS place
    FROM (${newest_responses})
    WHERE kind = 'playlist_index'
)
WHERE contains(lower(item ->> '$.name'), 'classical')
