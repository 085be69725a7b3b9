SELECT recording_id, source_id, source_song_id, count(*) - 1 AS num_removed
FROM recording_source
GROUP BY ALL
