SELECT kind, request_key, count(*) AS num_responses,
    count(*) FILTER (reason = 'malformed') AS num_malformed,
    count(*) FILTER (reason = 'error_body') AS num_errors,
    sum(num_copies - 1)::BIGINT AS num_redelivered,
    last(response_id ORDER BY fetched_at, response_id) FILTER (reason IS NULL) AS used_response_id,
    CASE
        WHEN count(reason) = count(*) THEN 'failed'
        WHEN last(reason ORDER BY fetched_at, response_id) IS NULL THEN 'ok'
        ELSE 'stale'
    END AS status
FROM (${classified_responses})
GROUP BY kind, request_key
