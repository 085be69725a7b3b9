-- For sources that are plain lower-case names, in a corpus whose prior can be estimated.
WITH triples AS (
    SELECT *, word || ' ' || lead(word) OVER own || ' ' || lead(word, 2) OVER own AS triple
    FROM (${document_words})
    WINDOW own AS (PARTITION BY doc_id ORDER BY place)
),
judged AS (
    SELECT *, count(triple) OVER (PARTITION BY doc_id, triple) > 1 AS is_repeat FROM triples
),
covered AS (
    SELECT *, bool_or(is_repeat) OVER (
        PARTITION BY doc_id ORDER BY place ROWS 2 PRECEDING
    ) AS in_repeat
    FROM judged
),
lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup_lines
    FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM documents)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    GROUP BY doc_id
),
signals AS (
    SELECT doc_id,
        count(place) AS n_words,
        coalesce(sum(length(word)), 0)::BIGINT AS word_chars,
        coalesce(sum(len(regexp_extract_all(word, '[#*$%&|<>]'))), 0)::BIGINT AS n_symbols,
        coalesce(any_value(lines.n_dup_lines), 0) AS n_dup_lines,
        count(*) FILTER (in_repeat) AS n_repeat_words,
        n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
        any_value(source) AS host
    FROM documents LEFT JOIN covered USING (doc_id) LEFT JOIN lines USING (doc_id)
    GROUP BY doc_id
),
hosts AS (
    SELECT host, count(*) AS n,
        count(*) FILTER (
            base_failed OR n_symbols / n_words > 0.1 OR n_dup_lines > 2
            OR word_chars / n_words < 3 OR word_chars / n_words > 10
        ) AS k,
        sum(k) OVER () / sum(n) OVER () AS mean
    FROM signals
    WHERE host IS NOT NULL
    GROUP BY host
),
spread AS (
    SELECT sum(n * (k / n - mean) ^ 2 / (mean * (1 - mean))) - (count(*) - 1) AS excess,
        sum(n) - sum(n * n) / sum(n) - (count(*) - 1) AS room
    FROM hosts
),
verdicts AS (
    SELECT host,
        if(excess > 0, least(greatest(room / excess - 1, 2), 1e6), 1e6) AS strength,
        (k + mean * strength) / (n + strength) AS rate,
        rate > 0.5 AND rate - 2 * sqrt(rate * (1 - rate) / (n + strength + 1)) > mean AS is_rejected
    FROM hosts, spread
)
SELECT signals.* EXCLUDE (host), NOT base_failed AND is_rejected IS NOT TRUE AS kept, host,
    rate AS host_failure_rate
FROM signals LEFT JOIN verdicts USING (host)
