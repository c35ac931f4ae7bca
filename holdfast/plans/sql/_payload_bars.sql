price_entries AS (
    SELECT b.*, unnest(json_keys(b.series)) AS day
    FROM (
        SELECT c.response_id, c.ingest_date, c.fetched_at, c.body,
            json_extract(c.body, '$."Time Series (Daily)"') AS series,
            json_extract_string(c.body, '$."Meta Data"."2. Symbol"') AS ticker
        FROM price_source c
    ) b
    WHERE json_type(b.series) = 'OBJECT'
),
price_bars AS (
    SELECT response_id, ingest_date, fetched_at,
        split_part(ticker, '.', 1) AS symbol,
        TRY_CAST(TRY_STRPTIME(day, '%Y-%m-%d') AS DATE) AS date,
        TRY_CAST(json_extract_string(series, '$."' || day || '"."1. open"') AS DECIMAL(20, 10)) AS open,
        TRY_CAST(json_extract_string(series, '$."' || day || '"."2. high"') AS DECIMAL(20, 10)) AS high,
        TRY_CAST(json_extract_string(series, '$."' || day || '"."3. low"') AS DECIMAL(20, 10)) AS low,
        TRY_CAST(json_extract_string(series, '$."' || day || '"."4. close"') AS DECIMAL(20, 10)) AS close,
        TRY_CAST(json_extract_string(series, '$."' || day || '"."5. volume"') AS BIGINT) AS volume
    FROM price_entries
),
fx_entries AS (
    SELECT b.*, unnest(json_keys(b.series)) AS day
    FROM (
        SELECT c.response_id, c.ingest_date, c.fetched_at,
            json_extract(c.body, '$."Time Series FX (Daily)"') AS series,
            json_extract_string(c.body, '$."Meta Data"."2. From Symbol"') AS from_currency,
            json_extract_string(c.body, '$."Meta Data"."3. To Symbol"') AS to_currency
        FROM fx_source c
    ) b
    WHERE json_type(b.series) = 'OBJECT'
),
fx_payload_bars AS (
    SELECT response_id, ingest_date, fetched_at, from_currency, to_currency,
        TRY_CAST(TRY_STRPTIME(day, '%Y-%m-%d') AS DATE) AS date,
        TRY_CAST(json_extract_string(series, '$."' || day || '"."1. open"') AS DECIMAL(38, 19)) AS open,
        TRY_CAST(json_extract_string(series, '$."' || day || '"."2. high"') AS DECIMAL(38, 19)) AS high,
        TRY_CAST(json_extract_string(series, '$."' || day || '"."3. low"') AS DECIMAL(38, 19)) AS low,
        TRY_CAST(json_extract_string(series, '$."' || day || '"."4. close"') AS DECIMAL(38, 19)) AS close
    FROM fx_entries
),
