WITH
--@ bars
done AS (SELECT 1)
SELECT symbol, date, open, high, low, close, volume, ingest_date FROM bars
