SELECT kind, request_key, source_id, document
FROM (${classified_responses})
WHERE reason IS NULL
QUALIFY row_number() OVER (
    PARTITION BY kind, request_key ORDER BY fetched_at DESC, response_id DESC
) = 1
