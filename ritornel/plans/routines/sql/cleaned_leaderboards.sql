WITH ${merged_names}
SELECT * FROM (
    WITH ${merged_recordings}
    ${both_leaderboards}
)
