classified AS (
    SELECT r.*,
        CASE
            WHEN http_status IS NULL OR http_status < 200 OR http_status > 299 THEN 'http_error'
            WHEN NOT coalesce(json_valid(body), false) THEN 'unparsable'
            WHEN json_type(body) <> 'OBJECT' THEN 'unparsable'
            WHEN coalesce(strpos(json_extract_string(body, '$.Information'),
                 'our standard API rate limit is 25 requests per day') > 0, false) THEN 'rate_limited'
            WHEN list_contains(json_keys(body), 'Error Message') THEN 'error_message'
            ELSE 'ok'
        END AS status
    FROM provider_responses r
),
landed AS (
    SELECT category, series, ingest_date, body, fetched_at, response_id FROM (
        SELECT c.*,
            CASE WHEN category = 'investment_options' THEN name ELSE split_part(name, '.', 1) END AS series,
            row_number() OVER (
                PARTITION BY category,
                    CASE WHEN category = 'investment_options' THEN name ELSE split_part(name, '.', 1) END,
                    ingest_date
                ORDER BY fetched_at DESC, response_id DESC) AS rn
        FROM classified c WHERE status = 'ok'
    ) WHERE rn = 1
),
