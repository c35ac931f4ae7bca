--@ classified
price_source AS (SELECT * FROM landed WHERE category = 'investment_options'),
fx_source AS (
    SELECT * FROM (
        SELECT c.*, row_number() OVER (PARTITION BY split_part(name, '.', 1), ingest_date ORDER BY fetched_at DESC, response_id DESC) AS rn
        FROM classified c
        WHERE category = 'exchange_rate' AND status = 'ok' AND http_status = 200
          AND json_type(json_extract(body, '$."Time Series FX (Daily)"')) = 'OBJECT'
          AND len(json_keys(json_extract(body, '$."Time Series FX (Daily)"'))) > 0
    ) WHERE rn = 1
),
--@ day_batches
