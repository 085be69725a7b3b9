-- Table expressions that stand in for the tables once recordings and links are merged.
recording_fate AS (${recording_survivors}),
recording AS (SELECT * FROM recording WHERE recording_id IN (SELECT kept_id FROM recording_fate)),
recording_performer AS (
    SELECT DISTINCT coalesce(kept_id, recording_id) AS recording_id, performer_id
    FROM recording_performer LEFT JOIN recording_fate USING (recording_id)
),
moved_links AS (
    SELECT coalesce(kept_id, recording_id) AS recording_id, source_id, source_song_id
    FROM recording_source LEFT JOIN recording_fate USING (recording_id)
),
recording_source AS (SELECT DISTINCT * FROM moved_links),
popularity_measure AS (
    SELECT popularity_measure_id, pop_measure_type_id, date, value,
        coalesce(kept_id, recording_id) AS recording_id
    FROM popularity_measure LEFT JOIN recording_fate USING (recording_id)
)
