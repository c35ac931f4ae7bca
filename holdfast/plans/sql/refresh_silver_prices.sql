WITH
--@ silver_batches
done AS (SELECT 1)
SELECT symbol, date, open, high, low, close, volume FROM day_dense
WHERE ingest_date = (SELECT max(ingest_date) FROM provider_responses WHERE category = 'investment_options')
