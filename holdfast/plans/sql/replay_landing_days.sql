WITH
--@ silver_batches
done AS (SELECT 1)
SELECT symbol, date, open, high, low, close, volume FROM (
    SELECT d.*, row_number() OVER (PARTITION BY symbol, date ORDER BY ingest_date DESC) AS rn FROM day_dense d
) WHERE rn = 1
