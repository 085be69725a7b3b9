SELECT r.*,
    (SELECT count(*) FROM recording_performer c WHERE c.recording_id = r.recording_id)
        AS num_credits,
    (SELECT count(*) FROM recording_source l WHERE l.recording_id = r.recording_id)
        AS num_links,
    (SELECT count(*) FROM popularity_measure m WHERE m.recording_id = r.recording_id)
        AS num_readings
FROM recording r
