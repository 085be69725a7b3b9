WITH titles AS (
    SELECT
        list_sort(list_distinct(
            regexp_extract_all(lower(strip_accents(title)), '[\p{L}\p{Nd}]+')
        )) AS words,
        min(song_id) AS song_id, arg_min(title, song_id) AS title
    FROM song GROUP BY 1
), postings AS (
    SELECT song_id, len(words) AS size, unnest(words) AS word FROM titles
), pairs AS (
    SELECT one.song_id AS song_a, other.song_id AS song_b, count(*) AS common,
        any_value(one.size + other.size) - count(*) AS either
    FROM postings one
    JOIN postings other ON other.word = one.word AND other.song_id > one.song_id
    GROUP BY 1, 2
)
SELECT song_a, song_b, a.title AS title_a, b.title AS title_b, common / either AS similarity
FROM pairs
JOIN titles a ON a.song_id = song_a
JOIN titles b ON b.song_id = song_b
WHERE 5 * common >= 4 * either
