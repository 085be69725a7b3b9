SELECT source_id, source_song_id, num_links, last_read_at,
    row_number() OVER (PARTITION BY source_id ORDER BY last_read_at NULLS FIRST, source_song_id)
        AS "position"
FROM (
    SELECT source_id, source_song_id, count(*) AS num_links
    FROM recording_source WHERE source_id BETWEEN 1 AND 4 GROUP BY ALL
)
LEFT JOIN (
    SELECT source_id, source_song_id, max(fetched_at) AS last_read_at
    FROM (${payload_figures}) WHERE reason IS NULL GROUP BY ALL
) USING (source_id, source_song_id)
