SELECT *,
    CASE
        WHEN document IS NULL THEN 'malformed'
        WHEN (document ->> '$.error') IS NOT NULL THEN 'error_body'
    END AS reason
FROM (
    SELECT *,
        CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body::JSON END
            AS document
    FROM (SELECT *, count(*) AS num_copies FROM crawl_response GROUP BY ALL)
)
