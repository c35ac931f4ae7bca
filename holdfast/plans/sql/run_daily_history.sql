--as_of: (SELECT max(ingest_date) FROM good_days)
WITH
--! dense_prices
--! dense_fx
--@ classified
good_days AS (SELECT ingest_date FROM classified GROUP BY ALL HAVING bool_and(status = 'ok')),
price_source AS (SELECT * FROM landed SEMI JOIN good_days USING (ingest_date) WHERE category = 'investment_options'),
fx_source AS (SELECT * FROM landed SEMI JOIN good_days USING (ingest_date) WHERE category = 'exchange_rate'),
--@ day_batches
dense_prices AS (
    SELECT * FROM day_dense QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY ingest_date DESC) = 1
),
dense_fx AS (
    SELECT * FROM fx_day_dense
    QUALIFY row_number() OVER (PARTITION BY from_currency, to_currency, date ORDER BY ingest_date DESC) = 1
),
--@ facts
done AS (SELECT 1)
SELECT * FROM daily_result
