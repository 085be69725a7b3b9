WITH ${merged_recordings}
SELECT f.recording_id, kept.song_id, f.kept_id, kept.recorded_date AS kept_date, kept.num_credits,
    (SELECT count(*) FROM moved_links l WHERE l.recording_id = f.kept_id) AS num_links,
    kept.num_readings
FROM recording_fate f
JOIN (${recording_totals}) kept ON kept.recording_id = f.kept_id
