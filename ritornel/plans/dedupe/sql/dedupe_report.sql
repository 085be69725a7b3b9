WITH stored_groups AS (${duplicate_groups}), ${merged_names},
song_groups AS (SELECT song_id FROM recording GROUP BY ALL HAVING count(*) > 1)
SELECT * FROM (
    WITH ${merged_recordings}
    SELECT 1 AS stage_no, 'composer' AS stage,
        (SELECT count(*) FROM composer_fate) AS rows_before,
        (SELECT count(*) FROM composer) AS rows_after,
        (SELECT count(*) FROM stored_groups WHERE table_name = 'composer') AS num_groups
    UNION ALL
    SELECT 2, 'performer', (SELECT count(*) FROM performer_fate), (SELECT count(*) FROM performer),
        (SELECT count(*) FROM stored_groups WHERE table_name = 'performer')
    UNION ALL
    SELECT 3, 'song', (SELECT count(*) FROM song_fate), (SELECT count(*) FROM song),
        (SELECT count(*) FROM stored_groups WHERE table_name = 'song')
    UNION ALL
    SELECT 4, 'recording', (SELECT count(*) FROM recording_fate), (SELECT count(*) FROM recording),
        (SELECT count(*) FROM song_groups)
    UNION ALL
    SELECT 5, 'recording_source', (SELECT count(*) FROM moved_links),
        (SELECT count(*) FROM recording_source),
        (SELECT count(*) FROM (SELECT * FROM moved_links GROUP BY ALL HAVING count(*) > 1))
)
