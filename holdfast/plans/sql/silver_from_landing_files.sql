WITH
--@ classified
price_source AS (SELECT * FROM landed WHERE category = 'investment_options'),
fx_source AS (SELECT * FROM landed WHERE category = 'exchange_rate'),
--@ day_batches
done AS (SELECT 1)
SELECT category, series, date,
    CAST(open AS DECIMAL(38, 19)) AS open, CAST(high AS DECIMAL(38, 19)) AS high,
    CAST(low AS DECIMAL(38, 19)) AS low, CAST(close AS DECIMAL(38, 19)) AS close, volume
FROM (
    SELECT 'investment_options' AS category, symbol AS series, date, open, high, low, close, volume, ingest_date
    FROM day_dense
    UNION ALL
    SELECT 'exchange_rate', from_currency || '_' || to_currency, date, open, high, low, close, NULL, ingest_date
    FROM fx_day_dense
)
QUALIFY row_number() OVER (PARTITION BY category, series, date ORDER BY ingest_date DESC) = 1
