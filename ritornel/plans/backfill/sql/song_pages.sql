SELECT song_id, title, page_no, count(*) OVER (PARTITION BY song_id) AS num_pages,
    count(recording_id) AS num_recordings,
    coalesce(sum(len(names)), 0)::BIGINT AS num_credits,
    coalesce(string_agg(
        recording_id || ':' || coalesce(array_to_string(names, '|'), ''), ';' ORDER BY recording_id
    ), '') AS recordings
FROM (
    SELECT *,
        (row_number() OVER (PARTITION BY song_id ORDER BY recording_id) + 99) // 100 AS page_no
    FROM song
    LEFT JOIN recording USING (song_id)
    LEFT JOIN (${performer_names}) USING (recording_id)
)
GROUP BY song_id, title, page_no
