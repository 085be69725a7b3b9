SELECT song_id, title, count(recording_id) AS num_recordings,
    coalesce(sum(len(names)), 0)::BIGINT AS num_credits,
    coalesce(string_agg(
        recording_id || ':' || coalesce(array_to_string(names, '|'), ''), ';' ORDER BY recording_id
    ), '') AS recordings
FROM song
LEFT JOIN recording USING (song_id)
LEFT JOIN (${performer_names}) USING (recording_id)
GROUP BY song_id, title
