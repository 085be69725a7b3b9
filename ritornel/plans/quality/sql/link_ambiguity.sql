SELECT recording_id, source_id, count(*) AS num_links,
    count(DISTINCT source_song_id) AS num_track_ids, num_track_ids = 1 AS unambiguous,
    CASE WHEN unambiguous THEN min(source_song_id) END AS sole_track_id,
    count(DISTINCT source_song_id) FILTER (num_recordings > 1) AS num_shared_ids
FROM (
    SELECT *,
        count(DISTINCT recording_id) OVER (PARTITION BY source_id, source_song_id) AS num_recordings
    FROM recording_source
)
GROUP BY recording_id, source_id
