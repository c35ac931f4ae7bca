--as_of: (SELECT max(ingest_date) FROM provider_responses)
WITH
--! bars
--! fx_bars
--@ classified
day_landed AS (SELECT * FROM landed WHERE ingest_date = {as_of}),
price_source AS (SELECT * FROM day_landed WHERE category = 'investment_options'),
fx_source AS (SELECT * FROM day_landed WHERE category = 'exchange_rate'),
--@ payload_bars
bars AS (
    SELECT symbol, date, open, high, low, close, volume FROM (
        SELECT p.*, row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC, response_id DESC) AS rn
        FROM price_bars p
    ) WHERE rn = 1
),
fx_bars AS (
    SELECT from_currency, to_currency, date, open, high, low, close FROM (
        SELECT p.*, row_number() OVER (PARTITION BY from_currency, to_currency, date
                                       ORDER BY fetched_at DESC, response_id DESC) AS rn
        FROM fx_payload_bars p
    ) WHERE rn = 1 AND date <= {as_of}
),
--@ facts
done AS (SELECT 1)
SELECT * FROM daily_result
WHERE NOT EXISTS (SELECT 1 FROM classified WHERE ingest_date = {as_of} AND status <> 'ok')
