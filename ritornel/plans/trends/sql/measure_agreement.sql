WITH scores AS (
    SELECT song_id, pop_measure_type_id AS measure, max(value) AS score
    FROM (${current_values})
    JOIN recording USING (recording_id)
    JOIN song USING (song_id)
    GROUP BY ALL
), ranks AS (
    SELECT a.measure AS measure_a, b.measure AS measure_b,
        rank() OVER (pair ORDER BY a.score) + count(*) OVER (pair ORDER BY a.score) AS twice_a,
        rank() OVER (pair ORDER BY b.score) + count(*) OVER (pair ORDER BY b.score) AS twice_b
    FROM scores a
    JOIN scores b ON b.song_id = a.song_id AND b.measure > a.measure
    WINDOW pair AS (PARTITION BY a.measure, b.measure)
)
SELECT measure_a, measure_b, count(*) AS num_songs,
    CASE WHEN min(twice_a) < max(twice_a) AND min(twice_b) < max(twice_b)
        THEN round(corr(twice_a, twice_b), 6)
    END AS spearman
FROM ranks
GROUP BY ALL
