search_lists AS (
    SELECT search_id, requested_at, json_extract(body, '$.bestMatches') AS matches
    FROM search_responses
    WHERE http_status = 200 AND coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT'
),
matches AS (
    SELECT search_id, requested_at, CAST(pos AS INTEGER) AS position,
        json_extract_string(matches, '$[' || pos || ']."1. symbol"') AS symbol,
        json_extract_string(matches, '$[' || pos || ']."2. name"') AS name,
        json_extract_string(matches, '$[' || pos || ']."3. type"') AS type,
        json_extract_string(matches, '$[' || pos || ']."4. region"') AS region,
        json_extract_string(matches, '$[' || pos || ']."5. marketOpen"') AS market_open,
        json_extract_string(matches, '$[' || pos || ']."6. marketClose"') AS market_close,
        json_extract_string(matches, '$[' || pos || ']."7. timezone"') AS timezone,
        json_extract_string(matches, '$[' || pos || ']."8. currency"') AS currency
    FROM (
        SELECT *, unnest(range(CAST(json_array_length(matches) AS BIGINT))) AS pos FROM search_lists
        WHERE json_type(matches) = 'ARRAY'
    )
),
