WITH latest AS (
    SELECT * FROM (${ranked_readings})
    WHERE pop_date = (SELECT max(date)::DATE FROM popularity_measure)
), figures (report, pop_measure_type_id, figure) AS (
    SELECT 'top_recordings', pop_measure_type_id, value::DOUBLE FROM latest WHERE top_rank <= 10
    UNION ALL
    SELECT 'bottom_recordings', pop_measure_type_id, value FROM latest WHERE bottom_rank <= 10
    UNION ALL
    SELECT 'top_' || entity || 's', pop_measure_type_id, avg_popularity FROM (${both_leaderboards})
    UNION ALL
    SELECT 'song_history', pop_measure_type_id, popularity_value FROM (${song_history})
    UNION ALL
    SELECT 'changes_for_all_measures', pop_measure_type, avg_change
    FROM (${changes_for_all_measures})
    UNION ALL
    SELECT 'biggest_movers', pop_measure_type, avg_change FROM (${biggest_movers})
)
SELECT report, pop_measure_type_id, type_name AS measure_type, name AS service_name,
    count(*) AS num_rows, min(figure) AS min_figure, max(figure) AS max_figure
FROM figures
LEFT JOIN pop_measure_type USING (pop_measure_type_id)
LEFT JOIN music_service USING (source_id)
GROUP BY ALL
