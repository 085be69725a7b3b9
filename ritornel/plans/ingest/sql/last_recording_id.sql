SELECT greatest(
    0,
    (SELECT max(recording_id) FROM recording),
    (SELECT max(recording_id) FROM recording_performer),
    (SELECT max(recording_id) FROM recording_source),
    (SELECT max(recording_id) FROM popularity_measure)
)
